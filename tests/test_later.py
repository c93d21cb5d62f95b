"""Test that scoring new payments only averages the history within the rolling window."""

from unittest.mock import Mock

from tests.compare import assert_same_rows
from txnlens.models.boosting import TreeSettings
from txnlens.plans import later
from txnlens.plans.model_features import build_model_features_from_export
from txnlens.sources.scratch import create_literal_df


def test_scoring_limits_client_history_to_rolling_window(spark, monkeypatch, tmp_path):
    # Synthetic payments: ten per minute, assigned round-robin to five clients.
    export_df = spark.range(1000, numPartitions=2).selectExpr(
        "id AS id_x",
        "string(TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id / 10))) AS date",
        "id % 5 AS client_id_x",
        "concat('$', pmod(hash(id), 9999) / 100) AS amount",
        "int(id % 9 = 0) AS target",
    )
    verdicts_df = create_literal_df(spark, [(3, 1)], "id_x bigint, verdict int")
    later.train(
        export_df, verdicts_df, f"{tmp_path}/model", settings=TreeSettings(1, 1, 0.3)
    )
    rolling_average_spy = Mock(wraps=later.add_rolling_average)
    monkeypatch.setattr(later, "add_rolling_average", rolling_average_spy)
    is_new = "id_x > 903 AND id_x % 3 = 0"
    scored_df = later.score(
        export_df.where(is_new), f"{tmp_path}/model", f"{tmp_path}/scores"
    )

    assert rolling_average_spy.call_args.args[0].count() == 100 + 5 * 6
    columns = ["id_x", "weekly_avg", "transaction_frequency"]
    expected_df = build_model_features_from_export(export_df).where(is_new)
    assert_same_rows(scored_df.select(columns), expected_df.select(columns))
