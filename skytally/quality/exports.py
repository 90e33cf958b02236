"""Ingest raw agency ticket exports, quarantining malformed lines instead of failing the job.

The expected line format is `ticket_no,flight_id,flight_no,fare_conditions,amount`, without quoting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.operators.joins import union_all
from skytally.sources.feeds import Sources
from skytally.sources.schemas import LONG, SALE, SOURCE_SCHEMAS, TEXT, schema
from skytally.sources.tables import TableSpec
from skytally.warehouse.layout import Warehouse

ACCEPTED = TableSpec("exported_tickets", schema(schema(line_id=LONG), SALE))
QUARANTINE = TableSpec(
    "export_quarantine", schema(SOURCE_SCHEMAS["ticket_exports"], verdict=TEXT)
)

OK = "ok"

# The regex each field must match, in validation order.
FIELD_PATTERNS = {
    "ticket_no": r"[0-9]+",
    "flight_id": r"[0-9]+",
    "flight_no": r"(?s).+",
    "fare_conditions": r"(?s).*",
    "amount": r"-?[0-9]{1,8}(\.[0-9]{1,2})?",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the five typed fields and a `verdict`: 'ok', or the first check that the line fails."""
    typed_columns = {}
    for position, field in enumerate(SALE):
        text = F.trim(F.get("_fields", position))
        is_well_formed = text.rlike(rf"\A{FIELD_PATTERNS[field.name]}\z")
        typed_columns[field.name] = F.when(
            is_well_formed, text.try_cast(field.dataType)
        )

    verdict = F.when(F.coalesce(F.trim("raw_line"), F.lit("")) == "", "empty")
    verdict = verdict.when(F.size("_fields") != len(SALE), "field_count")
    for name in FIELD_PATTERNS:
        verdict = verdict.when(F.col(name).isNull(), name)

    # Limit the split to one extra field, which is enough to detect too many fields.
    split_lines = lines.withColumn("_fields", F.split("raw_line", ",", len(SALE) + 1))
    return (
        split_lines.withColumns(typed_columns)
        .withColumn("verdict", verdict.otherwise(OK))
        .drop("_fields")
    )


def ticket_export_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store valid lines as typed tickets, quarantine the rest and return each line's verdict."""
    warehouse = Warehouse(spark, warehouse_dir)
    parsed = parse_lines(Sources(spark, source_dir).read("ticket_exports"))
    is_valid = F.col("verdict") == OK
    accepted, rejected = run_concurrently(
        spark,
        lambda: warehouse.table(ACCEPTED).replace(parsed.where(is_valid)),
        lambda: warehouse.table(QUARANTINE).replace(parsed.where(~is_valid)),
    )
    verdicts = [
        rejected.select("line_id", "verdict"),
        accepted.withColumn("verdict", F.lit(OK)),
    ]
    return union_all(verdicts)
