from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from echolake.llm import chat_trees, queries
from echolake.llm.corpus import CONVERSATIONS, DOCUMENTS, LABELS
from echolake.operators.lineage import materialize
from tests.llm.support import BPE_FILE, junk, generate_prose, with_conflicting_columns
from tests.support import write_source_file


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    texts = {seed: generate_prose(seed, 60 + 5 * seed) for seed in range(60)}
    # Texts with every word doubled pass the heuristic rules but are labelled as low quality.
    doubled_texts = [
        " ".join(f"{w} {w}" for w in generate_prose(seed).split())
        for seed in range(100, 115)
    ]
    texts |= dict(enumerate(doubled_texts, 100)) | dict(
        enumerate([*junk(1).values(), None, ""], 200)
    )
    texts |= {
        300: texts[0],
        301: f"{texts[1]} And more.",
        302: generate_prose(302, 60_000),
    }
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    write_source_file(
        tmp_path, DOCUMENTS, [*rows, rows[2], {"text": generate_prose(400)}]
    )
    write_source_file(
        tmp_path,
        LABELS,
        [{"doc_id": n, "quality": int(n < 100)} for n in texts if n < 200],
    )

    docs_df = with_conflicting_columns(
        DOCUMENTS.read(spark, str(tmp_path)), "kept", "score", "component_id"
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = [*texts, 2, None]
    dropped_ids_by_stage = [range(200, 206), range(100, 115), [0, 2], [301]]
    for (_, stage), doc_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        for doc_id in doc_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )

    chunks = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == set(remaining_ids)


def test_empty_inputs_return_no_rows(spark, tmp_path):
    for dataset in (DOCUMENTS, LABELS, CONVERSATIONS):
        write_source_file(tmp_path, dataset, [])

    def round_trip_conversations(spark, data_dir):
        trees_df = chat_trees.build_trees(CONVERSATIONS.read(spark, data_dir), BPE_FILE)
        return chat_trees.decode_conversations(trees_df, BPE_FILE)

    jobs = [
        corpus_pipeline.run,
        round_trip_conversations,
        queries.sentence_pieces,
        queries.exact_copies,
        queries.token_file_contents,
        queries.quality_verdicts,
        queries.near_copies,
        queries.document_token_counts,
        queries.texts_without_repeats,
        queries.quality_scores,
        queries.packed_pieces,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            list(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))
        )
