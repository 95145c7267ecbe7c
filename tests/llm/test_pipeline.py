import corpus_pipeline
from blockmill.llm import tasks
from blockmill.llm.corpus import Corpus
from tests.llm.support import insulting, prose, split_words, write_corpus


def test_each_stage_modifies_only_targeted_documents(spark, tmp_path):
    footer = prose(9, "footer")
    passage = prose(60, "passage")
    original = prose(200, "original")
    texts = {n: (prose if n % 5 else insulting)(60, n) for n in range(200)}
    texts |= {
        301: f"{prose(70, 301)}\n{footer}",
        302: f"{prose(70, 302)}\n{footer}!",
        303: footer,
        401: original,
        402: f"{original} with another ending",
        501: f"{prose(90, 501)} {passage}",
        502: f"{passage} {prose(90, 502)}",
        601: None,
        602: "",
        603: prose(5000, "long"),
    }
    rows = [(n, text, None, f"source {n % 4}") for n, text in texts.items()]
    corpus_dir = write_corpus(
        tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(150)]
    )
    expected_changes = {
        "toxicity": (set(range(0, 200, 5)), {}),
        "line_dedup": ({303}, {302: prose(70, 302)}),
        "near_dedup": ({402}, {}),
        "substring_dedup": (set(), {502: prose(90, 502)}),
    }

    docs_df = Corpus(spark, corpus_dir).documents
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in cleaning_stages] == list(expected_changes)
    for name, stage in cleaning_stages:
        input_df, docs_df = docs_df, tasks.store(stage(spark, docs_df, corpus_dir))
        dropped_ids, updated_texts = expected_changes[name]
        texts = {
            n: text for n, text in texts.items() if n not in dropped_ids
        } | updated_texts
        assert docs_df.dtypes == input_df.dtypes
        actual = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
        assert actual == {n: (text, len(text or "")) for n, text in texts.items()}
    token_counts_df = pack(spark, docs_df, corpus_dir).groupBy("doc_id").sum("n_tokens")
    assert dict(token_counts_df.collect()) == {
        n: len(split_words(text)) for n, text in texts.items()
    }


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
