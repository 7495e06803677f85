from collections import defaultdict

import pytest

import corpus_pipeline
from tablegate.frames import create_local_dataframe, materialize
from tests.llm import corpus
from tests.llm.corpus import generate_low_quality_text, generate_prose

SHARED_PASSAGE = generate_prose(999, 60)
INJECTED_DOCS = {
    100: generate_prose(1, 200),
    101: generate_prose(500, 3000),
    102: f"{generate_prose(500, 3000)} changed",
    103: f"{generate_prose(501, 70)}\n{SHARED_PASSAGE}",
    104: f"{SHARED_PASSAGE}\n{generate_prose(502, 70)}",
    105: SHARED_PASSAGE,
    106: generate_prose(503, 20),
    107: None,
    108: generate_low_quality_text(504, 100),
}
LABELLED_DOCS = {
    doc_id: (
        generate_prose(doc_id, 200)
        if doc_id % 5
        else generate_low_quality_text(doc_id, 200)
    )
    for doc_id in range(80)
}
EXPECTED_RETAINED_DOCS = {
    doc_id: text for doc_id, text in LABELLED_DOCS.items() if doc_id % 5
}
EXPECTED_RETAINED_DOCS |= {
    101: INJECTED_DOCS[101],
    103: INJECTED_DOCS[103],
    104: generate_prose(502, 70),
    None: generate_prose(505, 90),
}


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *LABELLED_DOCS.items(),
        *INJECTED_DOCS.items(),
        (2, LABELLED_DOCS[2]),
        (None, EXPECTED_RETAINED_DOCS[None]),
    ]
    corpus.with_clashing_columns(corpus.table(spark, rows)).write.parquet(
        str(dataset_dir / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in LABELLED_DOCS]
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(dataset_dir / "labels.parquet")
    )
    return str(dataset_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, dataset):
    docs = input_df = spark.read.parquet(f"{dataset}/documents.parquet")
    for (name, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [{0, 108}, {106}, {100, 102}, {105}]
    ):
        ids_before = {row.doc_id for row in docs.collect()}
        docs = materialize(stage(spark, docs, dataset), name)
        assert docs.dtypes == input_df.dtypes
        assert expected_dropped_ids <= ids_before - {
            row.doc_id for row in docs.collect()
        }
    assert corpus.collect_by_id(docs, "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in EXPECTED_RETAINED_DOCS.items()
    }
    assert corpus.preserves_clashing_columns(docs, replaced=[])


def test_empty_document_filter_does_not_evaluate_udf_twice(spark, dataset, capsys):
    corpus_pipeline.cut_repeated_passages(
        spark, spark.read.parquet(f"{dataset}/documents.parquet"), dataset
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_packed_pieces_concatenate_to_cleaned_texts(spark, dataset):
    texts = defaultdict(str)
    for piece in corpus_pipeline.run(spark, dataset).orderBy("piece").collect():
        texts[piece.doc_id] += piece.text
    assert texts == EXPECTED_RETAINED_DOCS


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_stage_handles_empty_input(spark, dataset, stage):
    empty_df = materialize(
        spark.read.parquet(f"{dataset}/documents.parquet").limit(0), "nothing"
    )
    assert materialize(stage(spark, empty_df, dataset), "nothing").collect() == []
