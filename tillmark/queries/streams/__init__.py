"""Streaming jobs that run over a stored table until all available data is processed."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.operators.admission import ACCEPTED
from tillmark.operators.retail.groups import build_customer_summaries
from tillmark.plans.intake import XP_QUARANTINE, XP_TABLE
from tillmark.plans.ledger import LEDGER
from tillmark.plans.retail import VIEWS
from tillmark.queries.standard import NEXT_ANALYSIS_DATE, create_sandbox_warehouse
from tillmark.schemas import TABLES
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming import calls, durations, school, sessions
