"""The stages together: what must go goes, and clean documents stay."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import DOC_SCHEMA, odd_texts, prose


def test_stages_on_planted_documents(spark, make_tables):
    """Made-up documents with one planted flaw each, among clean ones."""
    item, passage = prose(900, 30), prose(901, 60)
    texts = {i: prose(i, 100) for i in range(200)}
    texts |= {300 + i: f"{prose(300 + i, 40)} you idiot, you pathetic scum {prose(400 + i, 9)}"
              for i in range(40)}
    texts |= {500: texts[0], 501: f"{texts[1]} more"}
    texts |= {600: f"{prose(600, 50)} {passage}", 601: f"{prose(601, 50)} {passage}"}
    texts |= {700: f"{prose(700, 50)} {item}"}
    docs = [(i, text, "en", "src", len(text)) for i, text in texts.items()]
    labels = [(i, 1, int(300 <= i < 340)) for i in texts]
    folder = make_tables(documents=(docs, DOC_SCHEMA), benchmark=([(1, item)], "item_id long, text "
                                                                   "string"),
                         labels=(labels, "doc_id long, quality int, toxic int"))
    left = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = left.columns
        left = stage(spark, left, folder).checkpoint()
        assert left.columns == columns
        kept[name] = {row.doc_id: row for row in left.collect()}
    clean = {*range(200), 600}
    assert {*kept["toxicity"]} == {*texts} - {*range(300, 340)}
    assert {*kept["near_dedup"]} == {*kept["toxicity"]} - {500, 501}
    assert {*kept["substring_dedup"]} == {*kept["near_dedup"]}
    assert kept["substring_dedup"][601].text == prose(601, 50)
    assert kept["substring_dedup"][601].n_chars == len(prose(601, 50))
    assert {*kept["decontamination"]} == clean | {601}
    assert all(kept["decontamination"][i].text == texts[i] for i in clean)
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.select("doc_id").collect()} == clean | {601}


def test_odd_and_empty_tables(spark, make_tables, tmp_path):
    labels = ([(1, 1, 0), (2, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int")
    benchmark = ([(None, None)], "item_id long, text string")
    rows = [(i, text, None, None, None) for i, text in odd_texts()]
    folder = make_tables(documents=(rows, DOC_SCHEMA), labels=labels, benchmark=benchmark)
    assert corpus_pipeline.run(spark, folder).count() > 0
    spark.createDataFrame([], DOC_SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(
            f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
