import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payscope import runtime
from payscope.runtime import create_local_df, stage
from tests.comparing import collect_rows
from tests.llm.corpora import replace_words, make_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = make_text(100, 60)
TEXTS = {
    1: make_text(1, 200),
    2: make_text(1, 200),
    3: replace_words(make_text(1, 200), 50),
    4: f"{make_text(4, 150)}\n{PASSAGE}",
    5: f"{PASSAGE}\n{make_text(5, 150)}",
    6: None,
    7: "",
    8: "12 34 56",
    9: make_text(9, 20_000),
    None: make_text(10, 100),
}


@pytest.fixture(scope="module")
def outputs(spark) -> list:
    """Return the input DataFrame followed by the output of each pipeline stage."""
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 5 else "xx",
            None if doc_id == 9 else "web",
            len(text or ""),
        )
        for doc_id, text in TEXTS.items()
    ]
    dfs = [with_clashing_columns(create_local_df(spark, [*rows, rows[3]], SCHEMA))]
    for _, transform in corpus_pipeline.STAGES:
        dfs.append(stage(transform(spark, dfs[-1], "unused")))
    return dfs


def collect_doc_ids(df) -> list:
    return [row.doc_id for row in df.orderBy("doc_id").collect()]


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_filters_by_language_then_deduplicates(outputs):
    assert collect_doc_ids(outputs[1]) == [None, 1, 2, 3, 4, 4, 5, 9]
    assert collect_doc_ids(outputs[2]) == [None, 1, 4, 5, 9]


def test_removes_duplicate_passage_and_updates_n_chars(outputs):
    expected = {doc_id: TEXTS[doc_id] for doc_id in (None, 1, 4, 9)} | {
        5: make_text(5, 150)
    }
    assert dict(collect_rows(outputs[3].select("doc_id", "text"))) == expected
    assert outputs[3].filter(F.col("n_chars") != F.length("text")).isEmpty()


def test_upsamples_small_source_and_packs_every_copy(outputs, word_ids):
    assert collect_doc_ids(outputs[4].filter("source = 'web'")) == [
        None,
        None,
        1,
        1,
        4,
        4,
        5,
        5,
    ]
    token_count = sum(len(word_ids(row.text)) + 1 for row in outputs[4].collect())
    assert outputs[5].agg(F.sum("length")).first()[0] == token_count


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_local_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def get_gc_count(spark) -> int:
    collectors = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    bean_class = spark._jvm.Class.forName("java.lang.management.GarbageCollectorMXBean")
    count_method = bean_class.getMethod("getCollectionCount", None)
    return sum(count_method.invoke(collector, None) for collector in collectors)


def test_every_stage_calls_shrink_heaps(spark, monkeypatch):
    def raise_interrupted(session):
        raise InterruptedError

    monkeypatch.setattr(corpus_pipeline, "shrink_heaps", raise_interrupted)
    for _, transform in corpus_pipeline.STAGES:
        with pytest.raises(InterruptedError):
            transform(spark, create_local_df(spark, [], SCHEMA), "unused")


def test_shrink_heaps_also_triggers_executor_gc_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(runtime, "is_local", lambda _: False)
    initial_gc_count = get_gc_count(spark)
    runtime.shrink_heaps(spark)
    assert get_gc_count(spark) >= initial_gc_count + 2
