"""Publishing job: from named source tables to the named feature table and its exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskpanel.operators.panel import PANEL_INPUTS, assemble_panel
from riskpanel.plans.assemble import latest_targets
from riskpanel.session import run_folder
from riskpanel.sources.catalog import register_tables, replace_table
from riskpanel.spec import PANEL_COLUMNS

DATABASE = "riskpanel"
EXPORTED_AS_STORED = ("outcome_history", "target_results", "municipalities")


def publish(spark: SparkSession, out_dir: str, database: str = DATABASE) -> DataFrame:
    """Build ``feature_table`` from the tables of ``database``, replace it there, and export it
    with the decision inputs; one row per export with the rows and columns that were written."""
    inputs = {name: spark.table(f"{database}.{name}") for name in PANEL_INPUTS}
    panel = replace_table(assemble_panel(inputs), f"{database}.feature_table", f"{out_dir}/tables", "ano")
    exports = {"feature_table": panel.select(*PANEL_COLUMNS)}
    exports |= {name: spark.table(f"{database}.{name}") for name in EXPORTED_AS_STORED}
    exports["literacy_targets"] = latest_targets(spark.table(f"{database}.literacy_targets"))
    counts = []
    for name, rows in exports.items():
        path = f"{out_dir}/exports/{name}"
        rows.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        counts.append((name, written.count(), len(written.columns)))
    return spark.createDataFrame(counts, "table_name string, n_rows long, n_columns int")


def publish_catalog_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           database: str = DATABASE) -> DataFrame:
    """Register the raw tables by name and publish the feature table and the exports from them."""
    register_tables(spark, data_dir, [*PANEL_INPUTS, *EXPORTED_AS_STORED, "literacy_targets"], database)
    return publish(spark, out_dir or run_folder(spark, "published"), database)
