SELECT DISTINCT route, event_id, detail, row_time AS event_time FROM ${checked_feed} WHERE storable
