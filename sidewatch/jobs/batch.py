"""Batch job that builds the indicator tables and the safety report from the CSV archive."""

from pyspark.sql import DataFrame, SparkSession

from sidewatch.jobs.indicator_store import IndicatorStore
from sidewatch.operators import serving
from sidewatch.operators.indicators import SERIOUS_EVENTS
from sidewatch.rules import BATCH, Rules
from sidewatch.schema import REPORT_SCHEMA
from sidewatch.sources.archive_csv import read_archive
from sidewatch.storage.scratch import materialize
from sidewatch.storage.store import Store, Table

REPORT_CHARTS = Table(
    "report_charts",
    "panel string, series string, position int, label string, value double",
)


def export_archive(
    spark: SparkSession,
    csv_path: str,
    store_path: str,
    rules: Rules = BATCH,
    multi_line: bool = True,
) -> IndicatorStore:
    """Overwrite the seven indicator tables from a single scan of a CSV archive.

    If any write fails, the job fails and all tables are left unchanged. See
    :func:`~sidewatch.sources.archive_csv.read_archive` for ``multi_line``.
    """
    store = IndicatorStore(spark, store_path)
    store.export(read_archive(spark, csv_path, REPORT_SCHEMA, multi_line), rules)
    return store


def build_safety_report(stacked_indicators: DataFrame, store: Store) -> DataFrame:
    """Return the safety report and save its chart series to ``REPORT_CHARTS``.

    The report lists the top ten entries of each ranking, fifteen hospitalization pairs and the
    first twelve months. The charts cover all months and exclude the mean scores per event.
    """
    served_lists = materialize(
        serving.build_served_lists(stacked_indicators, pairs=serving.REPORT_PAIRS)
    )
    chart_series = serving.build_chart_series(
        served_lists.filter(~SERIOUS_EVENTS.owns_row())
    )
    store.commit(store.snapshot(), replace={REPORT_CHARTS: chart_series})
    return serving.build_report_sections(served_lists)
