"""Structured Streaming jobs: the incremental versions of the corpus, ingest and scoring jobs.

Each job reads a table as a file stream (new files become new micro-batches,
in arrival order), keeps its progress in a checkpoint folder, and maintains
an output table that is correct after every batch.  Re-deliveries across
batches are removed with streaming ``dropDuplicates`` on the key (state kept
in the state store, partitioned by key).  Sinks are idempotent per batch id
(``foreachBatch`` overwriting ``batch=<id>`` folders or whole small tables)
or Spark's exactly-once file sink, so a restart that replays a batch never
writes a row twice.

``run`` drives a query until all available input is consumed
(``availableNow``); on a live source the same query would run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.text import DEFAULT_NUM_FEATURES, as_document, hash_bucket, tokenize
from featureworks.functions.vectors import has_nan
from featureworks.operators.linear import sparse_prediction
from featureworks.operators.metrics import evaluate
from featureworks.operators.text import line_match_columns, unpivot_counts
from featureworks.session import is_folder
from featureworks.sources.libsvm import LIBSVM_COLUMNS, parse_libsvm_lines, quarantine, valid_libsvm
from featureworks.sources.tables import Location, read_table, table_path


def stream_table(spark: SparkSession, location: Location, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files (a single file is one batch).

    A path to one Parquet file is streamed as its folder filtered to that file
    name; a folder streams every file it holds, oldest first.
    """
    path = table_path(location, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, fname = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", fname).parquet(folder)
    return reader.parquet(path)


def run(query_builder, checkpoint: str, **trigger) -> None:
    """Start a stream with ``checkpoint`` and block until the available input is consumed."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def line_match_counts_stream(
    spark: SparkSession, location: Location, out: str, needles=("a", "b"), max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running counts of lines containing each needle; returns the counts table after the stream is consumed.

    Each batch's rows are reduced to small per-line-id counts, re-deliveries
    of a line_id are dropped against the state store, and a global
    aggregate keeps the totals; the counts table is rewritten after every batch.
    """
    src = stream_table(spark, location, "corpus_lines", max_files_per_trigger)
    per_row = src.filter(F.col("text").isNotNull()).select("line_id", *line_match_columns(F.col("text"), needles))
    totals = per_row.dropDuplicates(["line_id"]).agg(
        F.sum("n_rows").alias("n_rows"), *[F.sum(f"m{i}").alias(f"m{i}") for i in range(len(needles))]
    )
    table = f"{out}/counts"
    run(totals.writeStream.outputMode("complete").foreachBatch(_overwrite(table)), f"{out}/checkpoint")
    wide = spark.read.parquet(table)
    wide = wide.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in wide.columns])
    return unpivot_counts(wide, needles)


def document_frequency_stream(
    spark: SparkSession, location: Location, out: str, num_features: int = DEFAULT_NUM_FEATURES, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running hashed-term document frequencies and IDF; returns (bucket, df, idf) after the stream is consumed.

    Every new document adds one to the count of each distinct bucket it
    holds and to a document counter kept as bucket -1, so one streaming
    aggregate (at most num_features + 1 groups) carries both df and m.
    """
    src = stream_table(spark, location, "corpus_lines", max_files_per_trigger)
    # Each row becomes its distinct bucket ids before the de-duplication
    # shuffle, so that shuffle carries small integer arrays, not the text.
    buckets = F.array_distinct(F.transform(tokenize(as_document(F.col("text"))), lambda t: hash_bucket(t, num_features)))
    docs = src.filter(F.col("text").isNotNull()).select("line_id", buckets.alias("buckets")).dropDuplicates(["line_id"])
    marked = docs.select(F.explode(F.array_union(F.array(F.lit(-1)), F.col("buckets"))).alias("bucket"))
    counts = marked.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    table = f"{out}/document_frequency"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        m = batch.filter(F.col("bucket") == -1).select("df").first()
        m = 0 if m is None else int(m[0])
        idf = batch.filter(F.col("bucket") >= 0).select(
            F.col("bucket").cast("int"), F.col("df").cast("bigint"), F.log(F.lit(m + 1.0) / (F.col("df") + 1.0)).alias("idf")
        )
        idf.write.mode("overwrite").parquet(table)
        batch.unpersist()

    run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/checkpoint")
    return spark.read.parquet(table)


def model_metrics_stream(spark: SparkSession, location: Location, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-model accuracy and MSE over the latest score per (model, example); returns the metrics table.

    The latest score per key is a streaming max over (scored_at, score, ...),
    so a re-score replaces an earlier one whichever arrives first, and exact
    repeats change nothing.  After every batch the metrics table is rebuilt
    from that state.
    """
    src = stream_table(spark, location, "scores", max_files_per_trigger)
    latest = src.groupBy("model_name", "example_id").agg(F.max(F.struct("scored_at", "score", "prediction", "label")).alias("s"))
    table = f"{out}/metrics"

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("model_name", "s.prediction", "s.label")
        evaluate(rows, ["model_name"]).select("model_name", "n", "accuracy", "mse").write.mode("overwrite").parquet(table)

    run(latest.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/checkpoint")
    return spark.read.parquet(table)


def ingest_libsvm_stream(spark: SparkSession, location: Location, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append parsed LIBSVM lines to the examples table and invalid ones to the quarantine, exactly once.

    Batch ``k`` is written to ``examples/batch=k`` and ``quarantine/batch=k``
    with overwrite, so a batch replayed after a restart replaces its own
    earlier partial output instead of adding to it.
    """
    src = stream_table(spark, location, "libsvm_lines", max_files_per_trigger)
    catalog = read_table(spark, location, "datasets")
    parsed = parse_libsvm_lines(src, catalog)
    examples, bad = f"{out}/examples", f"{out}/quarantine"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid_libsvm(batch).write.mode("overwrite").parquet(f"{examples}/batch={batch_id}")
        quarantine(batch).write.mode("overwrite").parquet(f"{bad}/batch={batch_id}")
        batch.unpersist()

    run(parsed.writeStream.foreachBatch(publish), f"{out}/checkpoint")
    return read_batches(spark, examples, LIBSVM_COLUMNS)


def current_lines_stream(spark: SparkSession, location: Location, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current version of every (file_path, line_no) as corpus lines stream in; returns that table.

    A streaming aggregate holds each key's winner in the state store -- the
    max of (file_modified_at, ingested_at, line_id, text), a total order, so
    arrival order and repeated deliveries do not matter and a late row never
    displaces a newer version.  In update mode each batch emits the winners of
    the keys it touched; they are written to ``updates/batch=<id>`` with
    overwrite, so a replayed batch replaces its own output.  Only touched keys
    are written per batch, and the current table is the max over all update
    rows per key.
    """
    from featureworks.plans.corpus import merge_current_lines

    src = stream_table(spark, location, "corpus_lines", max_files_per_trigger)
    winners = src.groupBy("file_path", "line_no").agg(
        F.max(F.struct("file_modified_at", "ingested_at", "line_id", "text")).alias("v")
    )
    updates = f"{out}/updates"
    cols = ["file_path", "line_no", "line_id", "text", "file_modified_at", "ingested_at"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("file_path", "line_no", "v.line_id", "v.text", "v.file_modified_at", "v.ingested_at").write.mode(
            "overwrite"
        ).parquet(f"{updates}/batch={batch_id}")

    run(winners.writeStream.outputMode("update").foreachBatch(publish), f"{out}/checkpoint")
    history = spark.read.parquet(updates).select(*cols)
    return merge_current_lines(history.limit(0), history).select("file_path", "line_no", "line_id", "text", "file_modified_at")


def read_batches(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """All ``batch=<id>`` folders of a stream-written table, without the batch column."""
    return spark.read.parquet(folder).select(*columns)


def svm_scoring_stream(
    spark: SparkSession, location: Location, out: str, weights, dataset: str = "spam_terms", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Score arriving examples with fixed SVM weights; returns the appended (example_id, label, score, prediction) table.

    A repeated example_id is dropped against the state store before scoring;
    the file sink commits each batch exactly once.
    """
    src = stream_table(spark, location, "examples", max_files_per_trigger)
    score = sparse_prediction(list(weights))
    # Rows are scored before the de-duplication shuffle, so it carries
    # (example_id, label, score) instead of the vectors; copies score alike.
    rows = src.filter((F.col("dataset") == dataset) & ~has_nan("feature_values"))
    scored = (
        rows.select("example_id", "label", score.alias("score"))
        .dropDuplicates(["example_id"])
        .withColumn("prediction", F.when(F.col("score") > 0, 1.0).otherwise(0.0))
    )
    table = f"{out}/scores"
    run(scored.writeStream.format("parquet").option("path", table).outputMode("append"), f"{out}/checkpoint")
    return spark.read.parquet(table)
