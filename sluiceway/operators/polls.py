"""Rollups of poll responses, whose answers are nested under pages and questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sluiceway.functions.sql import filter_array
from sluiceway.functions.text import to_plain_number
from sluiceway.operators.ordered import with_running_total
from sluiceway.operators.reshape import aggregate, explode_with_position, evaluate_once

QUESTION_KEYS = ("survey_id", "question_id")


def flatten_answers(responses_df: DataFrame) -> DataFrame:
    """Flatten responses to one row per answer, with 1-based page, question and answer positions."""
    response_cols = ["response_id", "survey_id", "date_modified"]
    pages_df = explode_with_position(
        responses_df, "answer_pages", response_cols, "page_no", "page"
    )
    page_cols = [*response_cols, "page_no", "page.id AS page_id"]
    questions_df = explode_with_position(
        pages_df, "page.questions", page_cols, "question_no", "question"
    )
    question_cols = [
        *response_cols,
        "page_no",
        "page_id",
        "question_no",
        "question.id AS question_id",
    ]
    return explode_with_position(
        questions_df, "question.answers", question_cols, "answer_no", "answer"
    ).selectExpr(
        "response_id",
        "page_no",
        "question_no",
        "answer_no",
        "survey_id",
        "date_modified",
        "page_id AS survey_page_id",
        "question_id",
        "answer.choice_id",
        "answer.row_id",
        "answer.text AS answer_text",
    )


def group_answers_by_question(responses_df: DataFrame) -> DataFrame:
    """Return one row per response and answered question, with all of its ``answers`` to that question.

    Duplicate entries for a question are merged within the row, so respondents can be counted without a
    distinct aggregation.
    """
    entries = "flatten(array_compact(answer_pages.questions))"
    answered_entries = filter_array(
        entries,
        lambda entry: f"{entry}.id IS NOT NULL AND array_size({entry}.answers) > 0",
    )
    answered_df = evaluate_once(
        responses_df, {"entries": answered_entries}, keep=["survey_id"]
    )
    questions_df = answered_df.selectExpr(
        "*", "explode(array_distinct(entries.id)) AS question_id"
    )
    question_entries = filter_array(
        "entries", lambda entry: f"{entry}.id = question_id"
    )
    return questions_df.selectExpr(
        *QUESTION_KEYS, f"flatten({question_entries}.answers) AS answers"
    )


def choice_rollup(responses_df: DataFrame) -> DataFrame:
    """Compute each choice's response count and its percentage of the responses that answered the question."""
    # A null sentinel choice counts the question's respondents, so one aggregation yields both counts.
    choices = (
        "array_prepend(array_distinct(array_compact(answers.choice_id)), string(NULL))"
    )
    choices_df = group_answers_by_question(responses_df).selectExpr(
        *QUESTION_KEYS, f"explode({choices}) AS choice_id"
    )
    counts_df = aggregate(
        choices_df, [*QUESTION_KEYS, "choice_id"], {"choice_count": "count(*)"}
    )
    respondents_df = counts_df.filter("choice_id IS NULL").selectExpr(
        *QUESTION_KEYS, "choice_count AS answered"
    )
    joined_df = counts_df.filter("choice_id IS NOT NULL").join(
        respondents_df, list(QUESTION_KEYS)
    )
    return joined_df.selectExpr("*", "100d * choice_count / answered AS percentage")


def question_stats(responses_df: DataFrame, questions_df: DataFrame) -> DataFrame:
    """Compute answered and skipped counts for each given question, plus statistics where ``is_numerical`` is true."""
    answered_df = group_answers_by_question(responses_df)
    keys = list(QUESTION_KEYS)
    respondents_df = aggregate(responses_df, ["survey_id"], {"respondents": "count(*)"})
    answer_counts_df = aggregate(answered_df, keys, {"answered": "count(*)"})

    texts_df = answered_df.selectExpr(*keys, "explode(answers.text) AS text")
    numbers_df = texts_df.selectExpr(
        *keys, f"{to_plain_number('trim(text)', 'double')} AS value"
    ).filter("value IS NOT NULL")
    frequencies_df = aggregate(numbers_df, [*keys, "value"], {"frequency": "count(*)"})
    stats_df = exact_statistics(
        frequencies_df.join(questions_df.filter("is_numerical"), keys, "left_semi"),
        keys,
    )

    counts_df = questions_df.join(respondents_df, "survey_id", "left").join(
        answer_counts_df, keys, "left"
    )
    return counts_df.join(stats_df, keys, "left").selectExpr(
        *keys,
        "coalesce(answered, 0) AS answered",
        "coalesce(respondents, 0) - coalesce(answered, 0) AS skipped",
        "coalesce(number_count, 0) AS number_count",
        *(f"{stat}_value" for stat in ("min", "max", "mean", "median", "std")),
    )


def exact_statistics(frequencies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, min, max, mean, exact median and sample stddev per key from ``value`` and ``frequency``.

    Values are ranked block by block because Spark's built-in median collects a group's values in one task.
    """
    moments = {
        "number_count": "sum(frequency)",
        "mean_value": "sum(value * frequency) / sum(frequency)",
    }
    log_scale_block = "signum(value) * floor(log1p(abs(value)) * 1024)"
    ranked_df = with_running_total(
        frequencies_df, keys, ["value"], log_scale_block, "rank", "frequency"
    )

    def value_at_rank(rank: str) -> str:
        return f"max(value) FILTER (WHERE rank - frequency < {rank} AND {rank} <= rank)"

    agg_exprs = {
        "min_value": "min(value)",
        "max_value": "max(value)",
        "median_value": f"({value_at_rank('(number_count + 1) div 2')} + {value_at_rank('number_count div 2 + 1')}) / 2",
        "std_value": "sqrt(try_divide(sum(frequency * power(value - mean_value, 2)), number_count - 1))",
    }
    return aggregate(
        ranked_df.join(aggregate(frequencies_df, keys, moments), list(keys)),
        [*keys, *moments],
        agg_exprs,
    )
