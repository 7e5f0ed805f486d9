"""The corpus pipeline: what each stage keeps, and a whole run, on made-up documents."""

from collections import defaultdict

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _kept string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # Every fourth document is made-up junk between symbols.
    junk = lambda i: " ### ".join(prose(i, 240).split())
    texts = {i: junk(i) if i % 4 == 0 else prose(i, 240) for i in range(1, 121)}
    texts |= {200: None, 201: "", 202: texts[5], 203: texts[5], 204: "Too short."}
    rows = [(i, t, "en", "s", len(t or ""), "clash") for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 != 0), 0) for i in range(1, 121)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


GOOD = {i for i in range(1, 121) if i % 4} | {202, 203}


def test_quality_stages_keep_good_documents(spark, folder, docs):
    ruled = corpus_pipeline.apply_quality_rules(spark, docs, folder)
    assert ruled.columns == docs.columns and GOOD <= ids(ruled) and not ids(ruled) & {200, 201, 204}
    judged = corpus_pipeline.apply_quality_classifier(spark, docs, folder)
    assert judged.columns == docs.columns and GOOD <= ids(judged) and not ids(judged) & set(range(4, 121, 4))


def test_copies_lose_their_lines_and_then_their_rows(spark, folder, docs):
    cut = corpus_pipeline.remove_repeated_lines(spark, docs, folder)
    found = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and len(found) == docs.count()
    assert found[202].text == "" and found[202].n_chars == 0 and found[200].text is None and found[5].n_chars > 0
    alone = ids(corpus_pipeline.remove_near_duplicates(spark, docs, folder))
    assert alone >= GOOD - {202, 203} and not alone & {202, 203, 201}


def test_run_packs_what_every_stage_kept(spark, folder):
    pieces = defaultdict(int)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r.doc_id] += r.length
    # Emptied copies are near copies of each other; one of them stays.
    assert set(pieces) == GOOD - {203} and min(pieces[i] for i in GOOD - {202, 203}) > 100


def test_empty_tables(spark, folder, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
