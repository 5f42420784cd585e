"""Continuous views over the live streams: labels, latest positions, transitions, counts.

* Labelling is a stream-static join: arriving landed rows meet the broadcast
  cell index of the regions, so no state is kept.
* The newest position per aircraft is a streaming aggregation in update mode;
  the state store holds one row per address and survives restarts through
  the checkpoint.
* Transitions cannot use ``lag`` on a stream, and a late report may add,
  remove or change transitions around it. Each aircraft's timeline is kept
  in time chunks (as in the batch job). A micro-batch writes the chunks it
  touched anew, and readers take the newest version of each chunk and add the
  moves between chunks. Work per batch is bounded by the chunks touched, not by
  the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skylane.functions.text import strip_label
from skylane.functions.timefmt import from_epoch
from skylane.operators.labelling import enrich
from skylane.operators.spatial import CellIndex
from skylane.operators.traffic import entrance_exit_counts, transition_ends
from skylane.operators.transitions import DEFAULT_CHUNK_SECONDS
from skylane.schema import STATE_COLUMNS, STATE_SCHEMA
from skylane.sources.messages import decode_messages, rejected_messages, valid_states
from skylane.streaming.ingest import trigger_options
from skylane.streaming.store import BatchTable

_LOG_COLUMNS = [T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType())]
LABELLED_SCHEMA = T.StructType(
    STATE_SCHEMA.fields + [T.StructField("NAME", T.StringType()), T.StructField("IDENT", T.StringType())] + _LOG_COLUMNS
)

# -- labels --------------------------------------------------------------------


def labelled_store(spark: SparkSession, out_dir: str) -> BatchTable:
    return BatchTable(spark, f"{out_dir}/labelled", LABELLED_SCHEMA).ensure()


def label_stream(
    landed: DataFrame, index: CellIndex, out_dir: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, BatchTable]:
    """Label arriving landed rows and append them, with their log position, to the label store."""
    store = labelled_store(landed.sparkSession, out_dir)
    labelled = enrich(landed, index, keep=STATE_COLUMNS + ["msg_partition", "msg_offset"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, batch_id)

    query = (
        labelled.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )
    return query, store


def current_labels(labelled: DataFrame, columns: tuple[str, ...] = (*STATE_COLUMNS, "NAME")) -> DataFrame:
    """``columns`` and label of the latest write of each report: greatest offset, then partition.

    Earlier writes of a report, which may have sat elsewhere, lose all their
    labels; exact copies of the winning write collapse to one row per label.
    Both steps are rank filters that Spark cuts map-side (``WindowGroupLimit``),
    so a report written many times never gathers in one task.
    """
    newest = Window.partitionBy("icao24", "last_contact").orderBy(
        F.col("msg_offset").desc(), F.col("msg_partition").desc()
    )
    winners = labelled.withColumn("_rank", F.dense_rank().over(newest)).filter(F.col("_rank") == 1)
    one = Window.partitionBy("icao24", "last_contact", "IDENT").orderBy("batch_id")
    return (
        winners.withColumn("_n", F.row_number().over(one))
        .filter(F.col("_n") == 1)
        .select(*columns, "IDENT")
    )


# -- newest position per aircraft ---------------------------------------------

LATEST_COLUMNS = [
    "icao24", "callsign", "last_contact", "time_position", "longitude", "latitude", "geo_altitude", "on_ground", "true_track",
]


def latest_position_stream(
    messages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery, BatchTable, str]:
    """Newest valid message per address as a stateful aggregation, plus a quarantine stream.

    Returns the two queries, the table of aggregate updates and the quarantine path.
    """
    spark = messages.sparkSession
    decoded = decode_messages(messages)
    valid = valid_states(decoded)
    order = F.struct("last_contact", "msg_offset", "msg_partition")
    latest = valid.groupBy("icao24").agg(
        F.max_by(F.struct(*LATEST_COLUMNS), order).alias("r"), F.max(order).alias("o")
    )
    schema = T.StructType(
        [
            T.StructField("icao24", T.StringType()),
            T.StructField("r", latest.schema["r"].dataType),
            T.StructField("o", latest.schema["o"].dataType),
        ]
    )
    updates = BatchTable(spark, f"{out_dir}/latest_updates", schema).ensure()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates.append(batch, batch_id)

    agg_query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{checkpoint}/latest")
        .trigger(**trigger_options(available_now))
        .start()
    )
    quarantine_path = f"{out_dir}/quarantine"
    bad_query = (
        rejected_messages(decoded)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(**trigger_options(available_now))
        .start()
    )
    return agg_query, bad_query, updates, quarantine_path


def latest_positions(updates: BatchTable) -> DataFrame:
    """Resolve aggregate updates to one row per address (newest contact, offset, partition)."""
    w = Window.partitionBy("icao24").orderBy(F.col("o").desc(), F.col("batch_id").desc())
    return (
        updates.read()
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == 1)
        .select("r.*")
    )


# -- transitions -----------------------------------------------------------------

WRITERS = 8  # tasks that share the rows of one time chunk when they are written

_TRANSITION_FIELDS = [
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("time_position", T.LongType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("IDENT_prev", T.StringType()),
    T.StructField("IDENT_new", T.StringType()),
]
TRANSITION_COLUMNS = [f.name for f in _TRANSITION_FIELDS]
# Stored moves also carry the arriving report's identity, so a replayed batch's copies can be told apart.
TRANSITION_STORE_SCHEMA = T.StructType(
    _TRANSITION_FIELDS
    + [
        T.StructField("last_contact", T.LongType()),
        T.StructField("IDENT", T.StringType()),
        T.StructField("chunk", T.LongType()),
    ]
)
TRACKED_COLUMNS = ("icao24", "callsign", "time_position", "last_contact")  # all that transitions need of a report
TRACKED_LABELS_SCHEMA = T.StructType(
    [LABELLED_SCHEMA[name] for name in (*TRACKED_COLUMNS, "IDENT", "msg_partition", "msg_offset")]
    + [T.StructField("lc_chunk", T.LongType())]
)
MEMBERS_SCHEMA = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("last_contact", T.LongType()),
        T.StructField("lc_chunk", T.LongType()),
        T.StructField("tp_chunk", T.LongType()),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("IDENT", T.StringType()),
        T.StructField("entrances", T.LongType()),
        T.StructField("exits", T.LongType()),
        T.StructField("chunk", T.LongType()),
    ]
)
# First report and last label of an aircraft in a chunk; all null once no report is left there.
CHUNK_STORE_SCHEMA = T.StructType(
    [
        T.StructField("icao24", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("time_position", T.LongType()),
        T.StructField("first_label", T.StringType()),
        T.StructField("last_label", T.StringType()),
        T.StructField("chunk", T.LongType()),
    ]
)


def _newest(table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that the latest batch wrote for each key."""
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return table.withColumn("_n", F.dense_rank().over(latest)).filter("_n = 1").drop("_n")


class TransitionTracker:
    """Transitions kept per aircraft and time chunk, up to date after every micro-batch.

    ``labels`` keeps every labelled write, partitioned by the chunk of its
    ``last_contact``: all writes of one report share that value, so they sit in
    one partition. ``members`` records, partitioned by the chunk of each write's
    ``time_position``, which reports have a write there. A micro-batch reads the
    partitions of the chunks it touches and writes these chunks anew: ``moves``
    within a chunk, their ``counts``, and in ``chunks`` the first report and last
    label of each aircraft. Nothing else of the history is read.

    A move between two chunks follows from their first report and last label.
    Readers derive these moves, one row per aircraft and chunk, so a late chunk
    never makes a batch search the history for its neighbours.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, with_counts: bool = True
    ):
        self.spark = spark
        self.chunk_seconds = chunk_seconds
        self.labels = BatchTable(spark, f"{out_dir}/labels", TRACKED_LABELS_SCHEMA, partition_by=["lc_chunk"]).ensure()
        self.members = BatchTable(spark, f"{out_dir}/members", MEMBERS_SCHEMA, partition_by=["tp_chunk"]).ensure()
        self.chunks = BatchTable(spark, f"{out_dir}/chunks", CHUNK_STORE_SCHEMA, partition_by=["chunk"]).ensure()
        self.moves = BatchTable(spark, f"{out_dir}/moves", TRANSITION_STORE_SCHEMA, partition_by=["chunk"]).ensure()
        self.counts = BatchTable(spark, f"{out_dir}/counts", COUNTS_SCHEMA).ensure() if with_counts else None

    def _chunk_of(self, column: str = "time_position") -> F.Column:
        return F.floor(F.col(column) / F.lit(self.chunk_seconds))

    @staticmethod
    def _values(df: DataFrame, column: str) -> list:
        """Distinct values of a small column (chunk numbers touched by one micro-batch)."""
        return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]

    @staticmethod
    def _spread(df: DataFrame, chunk: str) -> DataFrame:
        """A few writers per chunk: each batch adds a few files, and no task writes a whole busy hour."""
        return df.repartition(chunk, F.pmod(F.xxhash64("icao24", "last_contact"), F.lit(WRITERS)))

    def ingest(self, arrived: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of labelled writes and bring the transitions up to date."""
        with_chunks = arrived.withColumn("lc_chunk", self._chunk_of("last_contact"))
        self.labels.append(self._spread(with_chunks, "lc_chunk"), batch_id)
        members = (
            with_chunks.filter(F.col("time_position").isNotNull())
            .select("icao24", "last_contact", "lc_chunk", self._chunk_of().alias("tp_chunk"))
            .distinct()
        )
        self.members.append(self._spread(members, "tp_chunk"), batch_id)
        self.update(arrived, batch_id)

    def update(self, arrived: DataFrame, batch_id: int) -> None:
        """Write the chunks touched by ``arrived`` (rows of this batch) anew."""
        # A new write of a report may move it to another chunk: its earlier chunk changes too.
        # All writes of a report share its contact chunk, so only those label partitions are read;
        # they hold this batch's rows as well.
        contact_chunks = self._values(arrived.select(self._chunk_of("last_contact").alias("c")), "c")
        touched = (
            self.labels.read()
            .filter(F.col("lc_chunk").isin(contact_chunks) & F.col("time_position").isNotNull())
            .join(arrived.select("icao24", "last_contact").distinct(), ["icao24", "last_contact"], "left_semi")
            .select("icao24", self._chunk_of().alias("chunk"))
            .distinct()
            .persist()
        )
        chunks = self._values(touched, "chunk")
        # Reports with a write in a touched chunk; their writes lie in the partitions of their contact chunks.
        reports = (
            self.members.read()
            .filter(F.col("tp_chunk").isin(chunks))
            .join(touched.withColumnRenamed("chunk", "tp_chunk"), ["icao24", "tp_chunk"], "left_semi")
            .select("icao24", "last_contact", "lc_chunk")
            .distinct()
            .persist()
        )
        writes = (
            self.labels.read()
            .filter(F.col("lc_chunk").isin(self._values(reports, "lc_chunk")))
            .join(reports.select("icao24", "last_contact"), ["icao24", "last_contact"], "left_semi")
        )
        rows = (
            current_labels(writes, TRACKED_COLUMNS)
            .filter(F.col("time_position").isNotNull())
            .withColumn("chunk", self._chunk_of())
            .join(touched, ["icao24", "chunk"], "left_semi")
            .withColumn("label", strip_label(F.col("IDENT")))
        )
        w = Window.partitionBy("icao24", "chunk").orderBy("time_position", "last_contact", "IDENT")
        ordered = (
            rows.withColumn("_prev", F.lag("label").over(w))
            .withColumn("_first", F.row_number().over(w) == 1)
            .withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
            .persist()
        )
        first = lambda column: F.max(F.when(F.col("_first"), F.col(column)))
        summary = ordered.groupBy("icao24", "chunk").agg(
            first("callsign").alias("callsign"),
            first("time_position").alias("time_position"),
            first("label").alias("first_label"),
            F.max(F.when(F.col("_last"), F.col("label"))).alias("last_label"),
        )
        moves = ordered.filter(F.col("_prev") != F.col("label")).select(
            "icao24",
            "callsign",
            "time_position",
            from_epoch(F.col("time_position")).alias("datetime"),
            F.col("_prev").alias("IDENT_prev"),
            F.col("label").alias("IDENT_new"),
            "last_contact",
            "IDENT",
            "chunk",
        )
        self.moves.append(moves.repartition("chunk"), batch_id)
        self.chunks.append(touched.join(summary, ["icao24", "chunk"], "left").repartition("chunk"), batch_id)
        if self.counts is not None:
            ends = transition_ends(self._moves_within(chunks), "chunk")
            # A row without a label stands for the chunk, so that one left without moves counts as empty.
            ends = ends.unionByName(touched.select("chunk", F.expr("CAST(NULL AS STRING) AS IDENT"), F.lit(0).alias("entrance"), F.lit(0).alias("exit")))
            counted = ends.groupBy("chunk", "IDENT").agg(F.sum("entrance").alias("entrances"), F.sum("exit").alias("exits"))
            self.counts.append(counted.coalesce(1), batch_id)
        ordered.unpersist()
        reports.unpersist()
        touched.unpersist()

    def _moves_within(self, chunks: list[int] | None = None) -> DataFrame:
        """Current moves inside single chunks: those of the newest version of each aircraft's chunk.

        A replayed micro-batch writes its moves again under the same batch id;
        one copy per arriving report is kept.
        """
        versions, moves = self.chunks.read(), self.moves.read()
        if chunks is not None:
            versions, moves = (t.filter(F.col("chunk").isin(chunks)) for t in (versions, moves))
        newest = versions.groupBy("icao24", "chunk").agg(F.max("batch_id").alias("batch_id"))
        return moves.join(newest, ["icao24", "chunk", "batch_id"], "left_semi").dropDuplicates(["icao24", "last_contact", "IDENT"])

    def _moves_between(self) -> DataFrame:
        """Moves whose two reports lie in different chunks of the aircraft's timeline."""
        known = _newest(self.chunks.read(), ["icao24", "chunk"]).filter(F.col("last_label").isNotNull())
        before = F.lag("last_label").over(Window.partitionBy("icao24").orderBy("chunk"))
        return (
            known.dropDuplicates(["icao24", "chunk"])
            .withColumn("IDENT_prev", before)
            .filter(F.col("IDENT_prev") != F.col("first_label"))
            .withColumn("datetime", from_epoch(F.col("time_position")))
            .withColumnRenamed("first_label", "IDENT_new")
            .select(*TRANSITION_COLUMNS)
        )

    def transitions(self) -> DataFrame:
        """Current transitions, within and between chunks."""
        return self._moves_within().select(*TRANSITION_COLUMNS).unionByName(self._moves_between())

    def running_counts(self) -> DataFrame:
        """Entrances, exits and total per label.

        Moves within chunks were counted as they arrived; those between chunks are added.
        """
        within = _newest(self.counts.read(), ["chunk"]).dropDuplicates(["chunk", "IDENT"]).filter(F.col("IDENT").isNotNull())
        parts = within.select("IDENT", "entrances", "exits").unionByName(entrance_exit_counts(self._moves_between()))
        totals = parts.groupBy("IDENT").agg(F.sum("entrances").alias("entrances"), F.sum("exits").alias("exits"))
        return totals.withColumn("total", F.col("entrances") + F.col("exits"))


def transition_stream(
    landed: DataFrame,
    index: CellIndex,
    out_dir: str,
    checkpoint: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    available_now: bool = True,
    with_counts: bool = True,
) -> tuple[StreamingQuery, TransitionTracker]:
    """Label arriving rows and keep per-chunk transitions (and, with ``with_counts``,
    running entrance and exit counts) up to date."""
    spark = landed.sparkSession
    tracker = TransitionTracker(spark, out_dir, chunk_seconds, with_counts=with_counts)
    kept = [*TRACKED_COLUMNS, "msg_partition", "msg_offset"]
    labelled = enrich(landed, index, keep=[*kept, "longitude", "latitude"]).select(*kept, "IDENT")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.persist()
        tracker.ingest(arrived, batch_id)
        arrived.unpersist()

    query = (
        labelled.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )
    return query, tracker
