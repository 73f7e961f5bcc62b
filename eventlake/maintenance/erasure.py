"""Erase dormant accounts' personal data from every store while preserving sales figures."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eventlake.functions.text import digest
from eventlake.functions.times import timestamp_lit
from eventlake.schemas import ACTIVITY, ORDERS
from eventlake.session import broadcast_if_small, run_in_parallel, materialise
from eventlake.sinks.tables import DayTable
from eventlake.sinks.text_folders import TextFolder
from eventlake.sinks.warehouse import Warehouse
from eventlake.storage import Location, RemoveFn

# Account IDs are matched between any of these delimiters, which also works for malformed JSON.
_DELIMITERS = r"""['"\\]"""


class IncompleteErasureError(RuntimeError):
    """Raised when a store still references an erased account, e.g. after a concurrent write."""


def find_dormant_accounts(
    activity_df: DataFrame, orders_df: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return accounts last seen before ``cutoff``, with their row counts. Empty IDs are ignored."""
    account_activity_df = activity_df.selectExpr(
        "user_id AS account_id", "timestamp AS seen", "false AS is_order"
    )
    return (
        account_activity_df.union(
            orders_df.selectExpr("customer_id", "order_date", "true")
        )
        .filter("account_id != ''")
        .groupBy("account_id")
        .agg(
            F.expr("max(seen) AS last_seen"),
            F.expr("count_if(NOT is_order) AS n_activity_rows"),
            F.expr("count_if(is_order) AS n_order_rows"),
        )
        .filter(F.col("last_seen") < timestamp_lit(cutoff))
    )


def erase_dormant_accounts(
    warehouse: Warehouse,
    folders: Mapping[str, Location],
    dead_letters: DayTable,
    cutoff: datetime,
    remove: RemoveFn,
) -> DataFrame:
    """Erase accounts last seen before ``cutoff`` and return this run's erasure counts per account.

    Activity rows are deleted. Orders are kept with the customer ID, street and city redacted. Lines
    in the text ``folders``, dead letters and rejected events that reference an account are deleted.
    The same applies to each store's journal and quarantine. Every store is then re-read, and
    ``IncompleteErasureError`` is raised if any reference remains.

    The activity and orders tables are processed last, so an account still shows as dormant while
    it has data elsewhere. Rerunning after an interruption therefore completes the erasure without
    a persisted account list.
    """
    spark = warehouse.spark
    activity = warehouse.table(ACTIVITY)
    orders = warehouse.table(ORDERS)
    for table in (activity, orders):
        table.finish_rewrites(remove)
    dormant_df = materialise(
        find_dormant_accounts(activity.read(), orders.read(), cutoff)
    )
    eraser = _Eraser.of(dormant_df, remove)

    jobs = [partial(eraser.letters, dead_letters, warehouse.rejects)]
    jobs += [
        partial(eraser.lines, TextFolder(spark, root), name)
        for name, root in folders.items()
    ]
    count_dfs = run_in_parallel(spark, call, jobs)
    table_specs = (activity, "user_id", eraser.without_users), (
        orders,
        "customer_id",
        eraser.blanked,
    )
    run_in_parallel(spark, lambda spec: eraser.rows(*spec), table_specs)

    count_columns = [
        "n_activity_rows",
        "n_order_rows",
        *(f"n_{name}_lines" for name in folders),
    ]
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in (*count_columns, "n_letters")
    ]
    counts_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs, dormant_df
    )
    return counts_df.groupBy("account_id").agg(
        F.max("last_seen").alias("last_seen"), *sum_exprs
    )


@dataclass(frozen=True)
class _Eraser:
    accounts: DataFrame
    bounds: Row
    remove: RemoveFn

    @classmethod
    def of(cls, accounts_df: DataFrame, remove: RemoveFn) -> "_Eraser":
        id_exprs = F.col("account_id"), F.octet_length("account_id")
        bounds = accounts_df.agg(
            *(agg_fn(expr) for expr in id_exprs for agg_fn in (F.min, F.max))
        ).first()
        return cls(broadcast_if_small(accounts_df.select("account_id")), bounds, remove)

    def naming(self, df: DataFrame, text: str) -> DataFrame:
        """Return each row once per dormant ``account_id`` in column ``text``, dropping that column.

        Tokens outside the IDs' value and length ranges, including most keys and all punctuation,
        are filtered out before the join.
        """
        min_id, max_id, min_length, max_length = self.bounds
        tokens = F.filter(
            F.split(text, _DELIMITERS),
            lambda token: F.octet_length(token).between(min_length, max_length)
            & token.between(min_id, max_id),
        )
        candidates_df = df.withColumn(
            "account_id", F.explode(F.array_distinct(tokens))
        ).drop(text)
        return candidates_df.join(self.accounts, "account_id", "left_semi")

    def lines(self, folder: TextFolder, store_name: str) -> DataFrame:
        find_matches = partial(self.naming, text="line")
        matches_df = folder.drop_lines(find_matches, self.remove)
        _verify_erased(find_matches(folder.read()), folder.root)
        if folder.withdrawn.root.exists():
            self.lines(folder.withdrawn, store_name)
        return matches_df.groupBy("account_id").agg(
            F.count("*").alias(f"n_{store_name}_lines")
        )

    def letters(self, dead_letters: DayTable, rejects: DayTable) -> DataFrame:
        if rejects.folder.exists():
            self._raw_messages(rejects)
        matches_df = self._raw_messages(dead_letters, "letter_id")
        return matches_df.groupBy("account_id").agg(
            F.count_distinct("letter_id").alias("n_letters")
        )

    def rows(
        self,
        table: DayTable,
        id_column: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        def read_account_rows(store: DayTable) -> DataFrame:
            return store.read().join(
                self.accounts.toDF(id_column), id_column, "left_semi"
            )

        # Preserve journal file names: streams track files by name and would reprocess renamed ones.
        for store, preserve_names in (
            (table.journal, True),
            (table.withdrawn, False),
            (table, False),
        ):
            if store.folder.exists():
                store.finish_rewrites(self.remove)
                rewrite = store.rewrite_each_file if preserve_names else store.rewrite
                rewrite(transform, self.remove, store.days_of(read_account_rows(store)))
                _verify_erased(read_account_rows(store), store.folder)

    def without_users(self, activity_df: DataFrame) -> DataFrame:
        return activity_df.join(self.accounts.toDF("user_id"), "user_id", "left_anti")

    def blanked(self, orders_df: DataFrame) -> DataFrame:
        blank = F.lit("")
        address = F.col("shipping_address")
        redactions = {
            "customer_id": blank,
            "shipping_address": address.withField("street", blank).withField(
                "city", blank
            ),
        }
        joined_df = orders_df.join(
            self.accounts, F.col("customer_id") == F.col("account_id"), "left"
        )
        is_unmatched = F.col("account_id").isNull()
        updates = {
            name: F.when(is_unmatched, F.col(name)).otherwise(value)
            for name, value in redactions.items()
        }
        return joined_df.withColumns(updates).drop("account_id")

    def _raw_messages(self, table: DayTable, *extra_columns: str) -> DataFrame:
        payload_hash = digest("raw_data")

        def find_matches() -> DataFrame:
            df = table.read().select(
                table.day_column, *extra_columns, "raw_data", payload_hash.alias("text")
            )
            return self.naming(df, "raw_data")

        def drop_matches(df: DataFrame) -> DataFrame:
            return df.join(
                matches_df.select("text").distinct(),
                payload_hash == F.col("text"),
                "left_anti",
            )

        table.finish_rewrites(self.remove)
        matches_df = materialise(find_matches())
        table.rewrite(drop_matches, self.remove, table.days_of(matches_df))
        _verify_erased(find_matches(), table.folder)
        return matches_df


def _verify_erased(remaining_df: DataFrame, store: Location) -> None:
    if count := remaining_df.count():
        raise IncompleteErasureError(
            f"{store.uri} still has {count} mentions of erased accounts"
        )
