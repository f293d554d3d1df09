"""Test the training dataset for the weekly random forest model."""

from pyspark.ml.linalg import DenseVector

from stitchcast.models import weekly_transfer
from stitchcast.operators.factors import build_default_priors
from stitchcast.operators.ledger import deduplicate_sales
from stitchcast.sources.tables import read_table
from tests.tables import make_sales_rows, write_tables


def test_features_are_stored_in_dense_vector_without_redundant_columns(spark, tmp_path):
    input_dir = write_tables(tmp_path, shop_sales=make_sales_rows({1: [2] * 120}))
    sales_df = deduplicate_sales(read_table(spark, input_dir, "shop_sales"), "category")
    dataset_df = weekly_transfer.build_model_dataset(
        sales_df, build_default_priors(spark)
    )

    assert {*dataset_df.columns} & {*weekly_transfer.FEATURE_COLUMNS} == {
        "lag_1",
        "expected_units",
    }
    assert len(weeks := dataset_df.collect()) > 14
    for week in weeks:
        assert isinstance(week.features, DenseVector)
        features = dict(
            zip(weekly_transfer.FEATURE_COLUMNS, week.features, strict=True)
        )
        assert (features["lag_1"], features["expected_units"]) == (
            week.lag_1,
            week.expected_units,
        )
