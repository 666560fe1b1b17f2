"""Batch question answering with a caller-chosen language model.

The model is a *provider*: a zero-argument factory returning a callable that
maps a list of prompts to a list of answers. It is created once per partition,
inside the task, so clients and weights are never shipped from the driver.
Repeated prompts are answered once; answers are written out before they are
joined back, so a retried task downstream does not call the model again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.text import render_template
from opsframe.session import materialize
from opsframe.sources.files import path_exists

Provider = Callable[[Sequence[str]], Sequence[str]]


def build_prompts(df: DataFrame, template: str, question_col: str = "question") -> DataFrame:
    """Add ``prompt``: the template with ``{question}`` filled in."""
    return df.withColumn("prompt", render_template(template.replace("{question}", "{" + question_col + "}")))


def _answer_batches(factory: Callable[[], Provider], batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for pdf in batches:
            prompts = pdf["prompt"].tolist()
            answers, errors = [], []
            for start in range(0, len(prompts), batch_size):
                chunk = prompts[start:start + batch_size]
                try:
                    out = list(model(chunk))
                    if len(out) != len(chunk):
                        raise ValueError(f"provider returned {len(out)} answers for {len(chunk)} prompts")
                    for a in out:
                        if isinstance(a, str):
                            answers.append(a)
                            errors.append(None)
                        else:
                            answers.append(None)
                            errors.append(f"non-text reply: {type(a).__name__}")
                except Exception as exc:
                    # A failed call is recorded per prompt; the job keeps going.
                    answers.extend([None] * len(chunk))
                    errors.extend([f"{type(exc).__name__}: {exc}"] * len(chunk))
            yield pd.DataFrame({"prompt": prompts, "answer": answers, "error": errors})
    return run


def answer_questions(df: DataFrame, question_col: str, provider: Callable[[], Provider],
                     template: str, partitions: int | None = None,
                     batch_size: int = 16) -> DataFrame:
    """Answer every row's question; adds ``answer`` and ``error`` (one of them null).

    ``partitions`` caps how many provider instances run at once.
    """
    prompted = build_prompts(df, template, question_col)
    prompts = prompted.select("prompt").where(F.col("prompt").isNotNull()).distinct()
    if partitions:
        prompts = prompts.repartition(partitions)
    answered = prompts.mapInPandas(_answer_batches(provider, batch_size),
                                   "prompt string, answer string, error string")
    answered = materialize(answered, "answers")
    return prompted.join(answered, "prompt", "left").drop("prompt")


def choose_provider(setting: str | None, providers: Mapping[str, Callable[[], Provider]], default: str) -> tuple[str, Callable[[], Provider]]:
    """The provider that a setting names exactly, else the default one, with its name."""
    name = setting if setting in providers else default
    return name, providers[name]


def answer_missing(questions: DataFrame, store: str, name: str, provider: Callable[[], Provider], parts: int = 1,
                   batch_size: int = 16) -> DataFrame:
    """Ask provider ``name`` the ``question``s to which the store holds no answer of its own, once each; return :func:`stored_answers`.

    Answers and failures are appended to the store in ``parts`` equal shares, each as soon as it is done. A run that
    stops midway loses one share at most, and the next run asks only what is unanswered or failed.
    """
    asked = questions.select(F.col("question").alias("prompt")).where("prompt is not null").distinct()
    for part in range(parts):
        share = asked.where(F.pmod(F.xxhash64("prompt"), F.lit(parts)) == part)
        if path_exists(questions.sparkSession, store):
            answered = stored_answers(questions.sparkSession, store).where((F.col("provider") == name) & F.col("answer").isNotNull())
            share = share.join(answered.select(F.col("question").alias("prompt")), "prompt", "left_anti")
        (share.mapInPandas(_answer_batches(provider, batch_size), "prompt string, answer string, error string")
         .select(F.col("prompt").alias("question"), F.lit(name).alias("provider"), "answer", "error", F.current_timestamp().alias("asked_at"))
         .write.mode("append").parquet(store))
    return stored_answers(questions.sparkSession, store)


def stored_answers(spark: SparkSession, store: str) -> DataFrame:
    """``question, provider, answer, calls``: the answer, null if every call failed, and the number of calls."""
    calls = spark.read.schema("question string, provider string, answer string, error string, asked_at timestamp").parquet(store)
    return (calls.groupBy("question", "provider")
            .agg(F.max_by("answer", F.when(F.col("answer").isNotNull(), F.col("asked_at"))).alias("answer"), F.count(F.lit(1)).cast("int").alias("calls")))
