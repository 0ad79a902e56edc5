"""Tests that the data sorted per task stays bounded as a collection grows."""

from retailflow.equivalent_sql import get_equivalent_sql
from retailflow.operators import nesting
from retailflow.plans.documents.builders import CUSTOMER_DOCUMENTS
from retailflow.sources.inputs import Inputs
from tests.comparison import assert_matches_sql


def test_partition_count_scales_with_total_nested_objects(
    spark, awkward_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shop = Inputs(spark, awkward_dir).shop
    object_count = shop.orders.count() + shop.lines.count()
    monkeypatch.setattr(nesting, "OBJECTS_PER_TASK", object_count // 30)
    documents_df = CUSTOMER_DOCUMENTS.documents(shop)
    assert documents_df.rdd.getNumPartitions() > 30
    assert_matches_sql(
        documents_df, get_equivalent_sql("export_customer_documents"), awkward_dir
    )
