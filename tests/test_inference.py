"""The stored answers of a language model, with made-up questions and a provider that fails on demand."""

from opsframe.operators.inference import answer_missing, choose_provider, stored_answers


def provider(name, failing):
    def connect():
        def answer(prompts):
            if any(p in failing for p in prompts):
                raise TimeoutError(prompts[0])
            return [f"{name} {p}" for p in prompts]
        return answer
    return connect


def test_only_missing_answers_are_asked_for(spark, scratch):
    questions = spark.createDataFrame([(q,) for q in ("a", "b", "b", "c", None)], "question string")
    store = f"{scratch}/answers"

    def run(name, failing, rows=questions):
        found = answer_missing(rows, store, name, provider(name, failing), parts=2, batch_size=1).collect()
        return sorted((r.question, r.provider, r.answer, r.calls) for r in found)

    first = run("x", {"b"})
    assert first == [("a", "x", "x a", 1), ("b", "x", None, 1), ("c", "x", "x c", 1)]
    second = run("x", set())
    assert second == [("a", "x", "x a", 1), ("b", "x", "x b", 2), ("c", "x", "x c", 1)]
    assert run("x", {"a", "b", "c"}) == second  # nothing is asked again
    assert len(run("y", {"a"})) == 6
    assert run("y", set(), questions.limit(0)) == sorted((r.question, r.provider, r.answer, r.calls) for r in stored_answers(spark, store).collect())


def test_provider_is_chosen_by_its_exact_name():
    both = {"x": provider("x", ()), "y": provider("y", ())}
    assert [choose_provider(s, both, "y")[0] for s in ("x", "X", "x ", None, "y")] == ["x", "y", "y", "y", "y"]
