"""SQL table functions for the school reports and the retail views and offers.

After ``register_functions``, ``SELECT * FROM early_arrivers('12:00:00', 5)`` works in any
``spark.sql`` query and can be filtered and joined like a table. Spark inlines each call into the
query plan, so arguments are pushed down to the scans as constants and no Python code runs.

Logic that does not depend on arguments is built once, as lazy views in ``relations``. The
parameterized functions are defined in this package's two ``.sql`` files.
"""

from collections.abc import Mapping
from datetime import date, datetime
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.analysis import read_analysis_date
from tillmark.schemas import RETAIL_TABLES, SCHOOL_TABLES
from tillmark.sources.warehouse import Warehouse
from tillmark.sql import relations

_CREATE_FUNCTION_SQL = "CREATE OR REPLACE TEMPORARY FUNCTION"


def _register_domain_functions(
    spark: SparkSession,
    domain: str,
    result_views: Mapping[str, DataFrame],
    today_sql: str,
) -> None:
    for name in result_views:
        spark.sql(
            f"{_CREATE_FUNCTION_SQL} {name}() RETURNS TABLE RETURN SELECT * FROM {domain}_{name}"
        )
    template = Template((Path(__file__).parent / f"{domain}.sql").read_text("utf-8"))
    for statement in filter(
        str.strip, template.substitute(today=today_sql).split(";\n")
    ):
        spark.sql(statement)


def register_functions(
    warehouse: Warehouse, as_of: datetime | None = None, today: date | None = None
) -> None:
    """Register a warehouse's tables and SQL table functions in its Spark session.

    Queries see every commit this session makes to the warehouse; register again to pick up commits
    from other sessions. Tables not yet loaded are treated as empty. ``today`` overrides the current
    date as the default for attendance reports. Retail functions use ``as_of``, falling back to the
    stored analysis date, and are registered as soon as either is available.
    """
    today_sql = f"DATE '{today.isoformat()}'" if today else "current_date()"
    registered_domains = set()

    def register_domain(
        spark: SparkSession, domain: str, result_views: dict, base_views: dict
    ) -> None:
        for name, df in (result_views | base_views).items():
            df.createOrReplaceTempView(f"{domain}_{name}")
        if domain not in registered_domains:
            _register_domain_functions(spark, domain, result_views, today_sql)
            registered_domains.add(domain)

    def refresh_domains(updated_warehouse: Warehouse, changed_tables: set[str]) -> None:
        snapshot = updated_warehouse.completed(SCHOOL_TABLES | RETAIL_TABLES)
        if (
            "school" not in registered_domains
            or changed_tables & relations.SCHOOL_INPUTS
        ):
            register_domain(
                snapshot.spark, "school", *relations.build_school_relations(snapshot)
            )
        if (
            "retail" not in registered_domains
            or changed_tables & relations.RETAIL_INPUTS
        ):
            if cutoff := as_of or read_analysis_date(snapshot):
                register_domain(
                    snapshot.spark,
                    "retail",
                    *relations.build_retail_relations(snapshot, cutoff),
                )

    warehouse.register_views(refresh_domains)
