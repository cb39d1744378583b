"""Streams of files landing in a folder: receivable exports and bank 3 statements.

Each landed file is read whole (``wholetext``) and numbered into lines, then
parsed by the same functions as the batch ingest.  Raw appends are idempotent
and tagged with a load id derived from the micro-batch, so a re-run of a batch
neither duplicates rows nor miscounts which records were new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sudsflow.operators.raw_store import RawTable
from sudsflow.plans.raw import RawLayer, envelope
from sudsflow.sources import landing
from sudsflow.streaming.state import StateStore

#: Files count however much older they are than the newest one.
ANY_AGE = "1000000d"

UPSERT_COLUMNS = (
    "stone_id",
    "no_da_parcela",
    "qtd_de_parcelas",
    "data_da_venda",
    "data_de_vencimento",
    "bandeira",
    "produto",
    "valor_bruto",
    "valor_liquido",
    "desconto_de_mdr",
    "ultimo_status",
    "data_do_ultimo_status",
)


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """``(file_name, text)`` per landed file, oldest first."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing_dir).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))


def file_lines(files: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` with 1-based line numbers."""
    return files.select("file_name", F.posexplode(F.split("text", "\n", -1)).alias("i", "line")).select(
        "file_name", (F.col("i") + 1).cast("bigint").alias("line_no"), "line"
    )


def route(file_name: F.Column) -> F.Column:
    name = F.lower(file_name)
    return F.when(name.contains("bank3"), "bank3").when(name.startswith("recebimentos"), "bank2")


def ingest_landed_batch(files: DataFrame, batch_id: int, layer: RawLayer, log: StateStore) -> None:
    """Parse one micro-batch of landed files into raw bank 3 / bank 2 and log every file."""
    if log.is_committed(batch_id):
        return
    load_id = f"stream-{batch_id}"
    lines = file_lines(files)
    names = files.select("file_name").distinct().select(
        "file_name", landing.is_partial("file_name").alias("partial"), route(F.col("file_name")).alias("source")
    )
    usable = lines.join(names.where(~F.col("partial") & F.col("source").isNotNull()).select("file_name"), "file_name", "left_semi")

    entries, _ = landing.bank3_parse(usable)
    bank3_records = entries.select("file_name", *landing.BANK3_COLUMNS)
    receivables = landing.receivable_records(usable)
    parsed = [
        ("bank3", envelope(bank3_records, landing.BANK3_COLUMNS).select("file_name", "hashid")),
        ("bank2", envelope(receivables.drop("line_no"), landing.RECEIVABLE_COLUMNS).select("file_name", "hashid")),
    ]
    counts = None
    for name, found in parsed:
        stored = layer.table(name).stored()
        candidates = found.groupBy("hashid").agg(F.min("file_name").alias("file_name"))
        if stored is not None:
            before = stored.where(F.col("load_id") != load_id).select("hashid")
            candidates = candidates.join(before, "hashid", "left_anti")
        accepted = landing.bank3_accepted_files(usable) if name == "bank3" else landing.receivable_accepted_files(usable)
        per_file = accepted.join(
            candidates.groupBy("file_name").agg(F.count("*").alias("new_records")), "file_name", "left"
        ).select("file_name", F.coalesce("new_records", F.lit(0)).alias("new_records"))
        counts = per_file if counts is None else counts.unionByName(per_file)

    log_rows = names.join(counts, "file_name", "left").select(
        "file_name",
        F.when(F.col("partial"), F.lit(None).cast("string")).otherwise(F.col("source")).alias("source"),
        F.when(F.col("partial"), "skipped")
        .when(F.col("source").isNull(), "ignored")
        .when(F.col("new_records").isNull(), "rejected")
        .otherwise("loaded")
        .alias("status"),
        F.when(F.col("partial") | F.col("source").isNull() | F.col("new_records").isNull(), F.lit(0))
        .otherwise(F.col("new_records"))
        .cast("bigint")
        .alias("new_records"),
    )
    writer = log.begin(batch_id)
    writer.append("files", log_rows)
    layer.table("bank3").append(envelope(entries.drop("file_name", "line_no").distinct(), landing.BANK3_COLUMNS), load_id=load_id)
    layer.table("bank2").append(
        envelope(landing.distinct_receivables(receivables), landing.RECEIVABLE_COLUMNS), load_id=load_id
    )
    writer.commit()


def start_landing_ingest(
    stream: DataFrame, raw_dir: str, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Ingest what has landed and stop, or go on until stopped if not ``available_now``."""
    spark = stream.sparkSession
    layer = RawLayer(spark, raw_dir)
    log = StateStore(spark, state_dir)
    writer = stream.writeStream.foreachBatch(lambda df, i: ingest_landed_batch(df, i, layer, log)).option(
        "checkpointLocation", checkpoint_dir
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def landed_files(state_dir: str, spark: SparkSession) -> DataFrame | None:
    return StateStore(spark, state_dir).read("files")


def receivable_instalments(path: str, spark: SparkSession) -> RawTable:
    """The receivables table merged by (receivable id, instalment); the last export wins."""
    return RawTable(spark, path, key=("stone_id", "no_da_parcela"), version=("last_file", "last_line"))


def upsert_receivables_batch(files: DataFrame, table: RawTable, batch_id: int) -> None:
    recs = landing.receivable_records(file_lines(files))
    merged = recs.select(
        *UPSERT_COLUMNS, F.col("file_name").alias("last_file"), F.col("line_no").alias("last_line")
    )
    table.append(merged, load_id=f"stream-{batch_id}")


def start_receivable_upsert(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    table = receivable_instalments(table_dir, stream.sparkSession)
    writer = stream.writeStream.foreachBatch(lambda df, i: upsert_receivables_batch(df, table, i)).option(
        "checkpointLocation", checkpoint_dir
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
