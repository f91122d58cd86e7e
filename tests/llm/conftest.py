import pytest
from hypothesis import settings

from tests.llm.corpora import documents, make_edge_case_documents

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")


@pytest.fixture
def unruly(spark):
    return make_edge_case_documents(spark)


@pytest.fixture
def no_documents(spark):
    return documents(spark, [], source=[])
