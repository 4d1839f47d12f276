"""Consent: resolve the consent file and apply it to hashed traffic.

Consent is given per clear number in a file that may list a number several
times.  The last row in file order wins and only the exact text ``yes``
grants consent; anything else, and any number missing from the file, is
denied.  Traffic carries hashed numbers, so decisions are keyed by the MD5
of the number.

Applying consent is a semi-join on the hashed number.  Its right side is
one row per consenting subscriber, which grows with the subscriber base, so
it is broadcast only after its row count has been checked; above the bound
the join shuffles and adaptive execution splits skewed keys (one gateway
line can carry a large share of all rows).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.config import (
    BROADCAST_MAX_ROWS,
    CONSENT_GRANTED,
    HOT_SHARE,
    SALT_BUCKETS,
    STREAM_BROADCAST_MAX_ROWS,
)
from meterflow.functions import pseudonymise
from meterflow.session import ensure_checkpoint_dir, keep_dealt


def resolve_consents(entries: DataFrame, granted: str = CONSENT_GRANTED, key: str | None = None) -> DataFrame:
    """One decision per non-null number: ``number, number_hash, consent, consents``.

    ``consent`` is the raw value of the number's row with the greatest
    ``line_no``; ``consents`` is true only when that value equals ``granted``
    exactly.  Numbers are compared as exact text.  ``key`` is the one that traffic is hashed with, if any.
    """
    last = (entries.where(F.col("number").isNotNull())
            .groupBy("number")
            .agg(F.max_by("consent", "line_no").alias("consent")))
    return last.select(
        "number",
        pseudonymise("number", key).alias("number_hash"),
        "consent",
        F.col("consent").eqNullSafe(granted).alias("consents"),
    )


def consent_conflicts(entries: DataFrame, granted: str = CONSENT_GRANTED) -> DataFrame:
    """Numbers whose consent rows disagree, with the value that wins.

    Values compare as exact text and null is a value of its own.
    """
    per_number = (entries.where(F.col("number").isNotNull())
                  .groupBy("number")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       (F.count_distinct("consent")
                        + F.max(F.col("consent").isNull().cast("long"))).alias("distinct_values"),
                       F.max_by("consent", "line_no").alias("resolved")))
    return per_number.where(F.col("distinct_values") >= 2).select(
        "number", "rows", "distinct_values", "resolved",
        F.col("resolved").eqNullSafe(granted).alias("consents"))


def hot_numbers(records: DataFrame, share: float = HOT_SHARE, col: str = "number") -> DataFrame:
    """Numbers that carry more than ``share`` of all rows of ``records``.

    At most ``1 / share`` numbers can each exceed that share, so the result
    is proven small enough to broadcast.  Counts are exact: one count and
    one aggregation with map-side combine.  Compute it from recent traffic
    and reuse it, since hot subscribers change slowly.
    """
    total = records.count()
    return (records.groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > F.lit(share * total)).select(col))


def _salted_semi_join(df: DataFrame, col: str, granted: DataFrame, hot: DataFrame,
                      buckets: int) -> DataFrame:
    hot_keys = F.broadcast(hot.select(F.col(hot.columns[0]).alias("_hot")).distinct())
    flagged = df.join(hot_keys, df[col] == hot_keys["_hot"], "left")
    salt = F.when(F.col("_hot").isNotNull(),
                  F.pmod(F.xxhash64(*[df[c] for c in df.columns]), F.lit(buckets)).cast("int")
                  ).otherwise(F.lit(0))
    salted = flagged.select(*[df[c] for c in df.columns], salt.alias("_salt"))
    hot_granted = (granted.join(hot_keys, granted["number_hash"] == hot_keys["_hot"], "left_semi")
                   .select("number_hash", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
                           .alias("_salt")))
    cold_granted = (granted.join(hot_keys, granted["number_hash"] == hot_keys["_hot"], "left_anti")
                    .select("number_hash", F.lit(0).alias("_salt")))
    side = cold_granted.unionByName(hot_granted)
    return (salted.join(side, (salted[col] == side["number_hash"]) & (salted["_salt"] == side["_salt"]),
                        "left_semi")
            .drop("_salt"))


def _semi_join_in_place(df: DataFrame, col: str, dealt: DataFrame, hot: DataFrame, buckets: int) -> DataFrame:
    """Rows of ``df`` whose number is in ``dealt``, which stays where it is.

    The few hot numbers are judged by a broadcast.  Their rows go through the join under keys that
    match nothing, which spread them over the tasks.
    """
    hot_keys = F.broadcast(hot.select(F.col(hot.columns[0]).alias("_hot")).distinct())
    hot_granted = F.broadcast(dealt.select(F.col("number_hash").alias("_hot_granted"))
                              .join(hot_keys, F.col("_hot_granted") == F.col("_hot"), "left_semi"))
    salt = F.pmod(F.xxhash64(*[df[c] for c in df.columns]), F.lit(buckets))
    key = F.when(F.col("_hot").isNull(), df[col]).otherwise(F.concat_ws("/", df[col], salt))
    judged = (df.where(df[col].isNotNull()).join(hot_keys, df[col] == F.col("_hot"), "left")
              .join(hot_granted, df[col] == F.col("_hot_granted"), "left").withColumn("_key", key)
              .join(dealt.select(F.col("number_hash").alias("_granted")).hint("shuffle_hash"),
                    F.col("_key") == F.col("_granted"), "left"))
    return (judged.where(F.col("_hot_granted").isNotNull() | F.col("_granted").isNotNull())
            .select(*[df[c] for c in df.columns]))


class ConsentSnapshot:
    """Resolved consent decisions, fixed for the lifetime of one job.

    Build it with ``ConsentSnapshot.load`` at job start.  For streams pass
    ``materialise=True``: the decisions are then checkpointed, so later edits
    of the consent file apply only from the next start.  If they are more than a few, the
    consenting numbers also stay on the executors, so that no micro-batch sends them anew;
    ``release`` frees them when the stream has ended.

    ``rows_bound`` is a proven upper bound on the number of decisions; a
    side of the joins below is broadcast only when it is at most
    ``broadcast_max_rows``.
    """

    # A list of hot subscribers is broadcast, so a longer one is not used.
    hot_max_rows = 10_000

    def __init__(self, decisions: DataFrame, rows_bound: int,
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS, dealt: DataFrame | None = None):
        self.decisions = decisions
        self.rows_bound = rows_bound
        self.broadcast_max_rows = broadcast_max_rows
        self.dealt = dealt

    @classmethod
    def load(cls, entries: DataFrame, *, materialise: bool = False,
             granted: str = CONSENT_GRANTED,
             broadcast_max_rows: int = BROADCAST_MAX_ROWS, key: str | None = None) -> "ConsentSnapshot":
        decisions = resolve_consents(entries, granted, key)
        if materialise:
            ensure_checkpoint_dir(decisions.sparkSession)
            decisions = decisions.checkpoint(eager=True)
            broadcast_max_rows = min(broadcast_max_rows, STREAM_BROADCAST_MAX_ROWS)
        # There is at most one decision per consent-file row, and counting
        # the rows needs no shuffle (Parquet keeps row counts in its footers).
        # Only when that bound is too large are the decisions counted exactly.
        bound = entries.count()
        if bound > broadcast_max_rows:
            bound = decisions.count()
        snapshot = cls(decisions, bound, broadcast_max_rows)
        if materialise and not snapshot.broadcastable:
            snapshot.dealt = keep_dealt(snapshot.granted_hashes(), "number_hash")
        return snapshot

    def release(self) -> None:
        """Free what stays on the executors; the snapshot can still be used."""
        if self.dealt is not None:
            self.dealt.unpersist()
            self.dealt = None

    @property
    def broadcastable(self) -> bool:
        """True when the decisions are proven small enough to broadcast."""
        return self.rows_bound <= self.broadcast_max_rows

    def _side(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.broadcastable else df

    def granted_hashes(self) -> DataFrame:
        """``number_hash`` of every consenting subscriber."""
        return self.decisions.where("consents").select("number_hash")

    def keep(self, df: DataFrame, col: str = "number", hot: DataFrame | None = None,
             salt_buckets: int = SALT_BUCKETS) -> DataFrame:
        """Rows of ``df`` whose hashed number consents; never multiplies rows.

        ``hot`` lists hashed numbers that carry a large share of the rows
        (see ``hot_numbers``).  When the consent side is too large to
        broadcast, a plain shuffle join would send all rows of such a number
        to one task; with ``hot`` given, those rows are spread over
        ``salt_buckets`` join keys and only their consent rows are
        replicated to match.  Streams need this most, since adaptive
        execution does not split skewed partitions inside micro-batches.
        """
        if self.broadcastable or hot is None or hot.count() > self.hot_max_rows:
            side = self._side(self.granted_hashes()) if self.dealt is None else self.dealt.hint("shuffle_hash")
            return df.join(side, df[col] == side["number_hash"], "left_semi")
        if self.dealt is not None:
            return _semi_join_in_place(df, col, self.dealt, hot, salt_buckets)
        return _salted_semi_join(df, col, self.granted_hashes(), hot, salt_buckets)

    def aggregate_consenting(self, records: DataFrame,
                             aggregate: Callable[[DataFrame], DataFrame],
                             col: str = "number") -> DataFrame:
        """``aggregate`` applied to the consenting rows of ``records``.

        ``aggregate`` must keep ``col`` as a grouping key (or as a column of
        kept rows).  Consent is decided per subscriber, so filtering before
        or after such an aggregation gives the same rows: a broadcastable
        consent side filters the records first, so less data is aggregated;
        a large one is joined to the aggregate, which is much smaller than
        the records and spreads the hot subscriber over its groups.
        """
        if self.broadcastable:
            return aggregate(self.keep(records, col))
        return self.keep(aggregate(records), col)

    def lookup(self, df: DataFrame, col: str = "number") -> DataFrame:
        """``df`` plus the raw resolved ``consent`` value, null when unlisted."""
        side = self._side(self.decisions.select("number_hash", "consent"))
        return (df.join(side, df[col] == side["number_hash"], "left")
                .select(*[df[c] for c in df.columns], side["consent"]))

    def unlisted(self, df: DataFrame, col: str = "number") -> DataFrame:
        """Rows of ``df`` whose hashed number has no row in the consent file."""
        side = self._side(self.decisions.select("number_hash"))
        return df.join(side, df[col] == side["number_hash"], "left_anti")

    def with_status(self, df: DataFrame, col: str = "number") -> DataFrame:
        """``df`` plus ``status``: 'consenting', 'refused' (listed, not granted) or 'unlisted'."""
        side = self._side(self.decisions.select("number_hash", "consents"))
        status = (F.when(side["number_hash"].isNull(), F.lit("unlisted"))
                  .when(side["consents"], F.lit("consenting"))
                  .otherwise(F.lit("refused")))
        return (df.join(side, df[col] == side["number_hash"], "left")
                .select(*[df[c] for c in df.columns], status.alias("status")))
