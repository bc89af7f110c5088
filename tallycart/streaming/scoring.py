"""Streaming scoring of churn prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.model import scoring
from tallycart.model.trees import TreeModel
from tallycart.operators.joins import find_hot_keys, salted_join, union_by_name
from tallycart.operators.requests import filter_by_endpoint
from tallycart.sources import files
from tallycart.sources.outputs import Outputs
from tallycart.streaming.feeds import read_parquet_stream
from tallycart.streaming.job import StreamJob
from tallycart.streaming.sinks import KeyedTable
from tallycart.streaming.state import split_rows_and_states, with_state

# Avoid ``date_trunc``, which converts through the session time zone and is affected by DST transitions.
_HOUR_START = (
    "timestampadd(HOUR, hour(received_at), CAST(date(received_at) AS timestamp_ntz))"
)
_SCORES_SCHEMA = "customer_id string, score struct<edition: int, churn_probability: double, risk_tier: string>"


class RequestScoring(StreamJob):
    """Writes one response per ``predict`` request and maintains hourly totals per outcome.

    Customers are scored on each job start, and that version of the scores is loaded into the streaming state. The
    state also retains all request ids indefinitely for deduplication, so a micro-batch reads only its own requests.
    """

    def __init__(self, outputs: Outputs, features: DataFrame, model: TreeModel) -> None:
        super().__init__(outputs)
        self.scores = outputs.child("scores")
        self.answers = outputs.child("answers")
        schema = "hour_start timestamp_ntz, outcome string, requests long, probability_sum double"
        self.hours = KeyedTable(
            outputs.child("hourly_outcomes"),
            schema,
            ["hour_start", "outcome"],
            rewrite_every=1,
        )

        version = sum(
            map(self.scores.has, files.list_dir(outputs.spark, self.scores.folder))
        )
        score_expr = (
            f"struct({version} AS edition, churn_probability, risk_tier) AS score"
        )
        self.scores.write(
            f"edition={version}",
            scoring.score(features, model).selectExpr("customer_id", score_expr),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        requests_df = filter_by_endpoint(stream_df, "predict").select(
            "request_id", "received_at", "customer_id"
        )
        scores_df = read_parquet_stream(
            stream_df.sparkSession, self.scores.folder, "edition=*", _SCORES_SCHEMA
        )
        deduped_df = requests_df.dropDuplicates(["request_id"])
        return with_state(
            deduped_df,
            union_by_name([requests_df, scores_df]),
            ["customer_id"],
            "max(score) AS latest",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df, scores_df = split_rows_and_states(batch_df, ["customer_id"])
        scored_df = salted_join(
            requests_df,
            scores_df,
            "customer_id",
            find_hot_keys(requests_df, "customer_id"),
            "request_id",
            "left",
        )
        outcome_expr = "if(customer_id IS NULL, 'invalid', coalesce(latest.risk_tier, 'not_found')) AS outcome"
        responses_df = self.hold(
            scored_df.selectExpr(
                *requests_df.columns, outcome_expr, "latest.churn_probability"
            )
        )
        self.answers.write(f"batch={batch_id}", responses_df)
        increment_exprs = (
            f"{_HOUR_START} AS hour_start",
            "outcome",
            "1L AS requests",
            "churn_probability AS probability_sum",
        )
        self.hours.add(responses_df.selectExpr(*increment_exprs), batch_id)

    def result(self) -> DataFrame:
        avg_probability = F.expr("probability_sum / requests")
        return (
            self.hours.read()
            .withColumn("avg_churn_probability", avg_probability)
            .drop("probability_sum")
        )
