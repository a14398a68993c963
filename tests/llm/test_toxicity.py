"""Test the string kernel against a reference implementation, and the classifier on unseen texts.

The toxic sentences are synthetic test data.
"""

import random
import zlib
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tantiem.llm import queries, toxicity
from tantiem.llm.sentences import MAX_EXTRA_LETTERS, SentenceBatch, SubsequenceMatcher
from tantiem.llm.string_kernel import ANY_GAP, GAP_DECAY, Landmarks, make_window_batch
from tantiem.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tantiem.llm.toxicity_training import (
    SUBSEQUENCE_SVM_PARAMS,
    WORD_SVM_PARAMS,
    fit_svm,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["nincompoop", "blockhead", "scoundrel", "dimwit"]
WORDS = [b"a", b"banana", b"bandana", b"cabana", b"dimwit", b"dimxwit"]


@cache
def subsequences(word, most_skipped):
    word, weights = b" " + word + b" ", Counter()
    for positions in combinations(range(len(word)), 3):
        if (skipped := positions[2] - positions[0] - 2) <= most_skipped:
            key = bytes(word[i] for i in positions)
            weights[key] = max(weights[key], GAP_DECAY**skipped)
    norm = sum(weight**2 for weight in weights.values()) ** 0.5
    return {key: weight / norm for key, weight in weights.items()}


def reference_kernel(left_words, right_words, most_skipped):
    left, right = (
        [subsequences(word, most_skipped) for word in words]
        for words in (left_words, right_words)
    )
    return np.square(
        [[sum(a[key] * b[key] for key in a.keys() & b) for b in right] for a in left]
    )


def reference_spreads(words, insults):
    for start, end in combinations(range(len(words) + 1), 2):
        letters = b"".join(words[start:end])
        for insult_id, insult in enumerate(insults):
            positions = [-1]
            for letter in insult:
                positions.append(letters.find(letter, positions[-1] + 1))
            within_gap_limit = all(
                0 <= pos <= 2 * i + MAX_EXTRA_LETTERS
                for i, pos in enumerate(positions[1:])
            )
            ends_in_last_word = len(letters) - len(words[end - 1]) <= positions[-1]
            if positions[1] == 0 and within_gap_limit and ends_in_last_word:
                if len(letters) <= 2 * len(insult) + MAX_EXTRA_LETTERS:
                    yield letters, insult_id


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(10), []
    for doc_id in range(600):
        words = random_words(rng, 12) + [rng.choice(INSULTS)] * (doc_id % 4 == 0)
        texts.append(" ".join(rng.sample(words, len(words))) + ".")
    texts += ["Here is a harmless gardener. What a blockhead."] * 200
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 600)) for doc_id in range(800)]
    edge_case_labels = [(None, 1), (1, None), (9999, 1), (0, 0), (800, 1)]
    return train_toxicity_model(
        documents(spark, [*texts, None]),
        make_df(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize("most_skipped", [WORD_SVM_PARAMS.most_skipped, ANY_GAP])
def test_kernel_and_feature_inner_products_match_reference(most_skipped):
    landmarks = Landmarks(windows := make_window_batch(WORDS), most_skipped)
    expected = reference_kernel(WORDS, WORDS, most_skipped)
    features = landmarks.project(windows, landmarks.whitening())
    assert landmarks.kernel(windows) == pytest.approx(expected, abs=1e-5)
    assert features @ features.T == pytest.approx(expected, abs=1e-4)
    assert not landmarks.kernel(make_window_batch(WORDS, topics=1)).any()


def test_svm_matches_dual_solution_on_exact_kernel():
    rng = random.Random(1)
    obfuscated = [word[:i] + "x" + word[i:] for word in INSULTS for i in range(7)]
    words = [
        word.encode()
        for word in [*INSULTS, *obfuscated, *sorted(set(random_words(rng, 150)))]
    ]
    labels = np.where(np.arange(len(words)) < len(INSULTS) + len(obfuscated), 1.0, -1.0)
    train_idx = [i for i in range(len(words)) if i < len(INSULTS) or i % 3]
    gram = reference_kernel(words, [words[i] for i in train_idx], ANY_GAP)
    duals = np.zeros(len(train_idx))
    params = WORD_SVM_PARAMS._replace(most_skipped=ANY_GAP)
    for j in list(range(len(train_idx))) * 300:
        gradient = (
            labels[train_idx[j]]
            * (gram[train_idx[j]] @ (duals * labels[train_idx]) - 1)
            - 1
        )
        duals[j] = max((duals[j] - gradient) / (1 + 1 / params.cost), 0)
    expected = gram @ (duals * labels[train_idx]) - 1
    signed_weights = {(words[i], 0): labels[i] for i in train_idx}

    def compute_margins(landmarks):
        return fit_svm(signed_weights, landmarks, params).margins(
            make_window_batch(words)
        )

    assert compute_margins(list(signed_weights)) == pytest.approx(expected, abs=0.02)
    assert (
        np.sign(compute_margins(list(signed_weights)[:8])) == np.sign(expected)
    ).all()
    assert (np.sign(expected) == labels).all()


@given(*(st.lists(st.from_regex("(ab?|ba?|c){1,4}", fullmatch=True), unique=True),) * 2)
def test_subsequence_matcher_finds_all_spans_within_gap_limit(words, insults):
    sentences = SentenceBatch(pa.array([" ".join(words)]))
    insults = list(map(str.encode, insults))
    spans, insult_ids = SubsequenceMatcher(insults, (), {}).find(sentences)
    actual = zip(sentences.closed_up(spans).to_pylist(), insult_ids)
    assert sorted(actual) == sorted(
        reference_spreads(sentences.words().to_pylist(), insults)
    )


def test_detects_insults_with_gaps_and_inserted_characters(spark, model):
    obfuscated = "BLOCKHEAD! block-head b.l.o.c.k.h.e.a.d blockxhead scoundreeeeel nin7compoop dimmwit"
    toxic = [
        *obfuscated.split(),
        "such d i m w i t",
        "you,dimwit",
        "fine words " * 20_000 + "dimwit",
    ]
    clean = [
        "block",
        "headline",
        "sound",
        "a harmless gardener",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*clean, *toxic]), "score row toxic_sentences"
    )
    filtered_df = drop_toxic(corpus, model)
    assert filtered_df.dtypes == corpus.dtypes
    assert sorted_rows(filtered_df, "doc_id", "score") == [
        (doc_id, "mine") for doc_id in range(len(clean))
    ]


def test_detects_insult_with_arbitrary_insertions(spark):
    rng = random.Random(3)
    texts = [
        " ".join(random_words(rng, 12) + ["stupid"] * (doc_id < 40))
        for doc_id in range(200)
    ]
    labels = make_df(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(200)], LABEL_SCHEMA
    )
    model = train_toxicity_model(documents(spark, texts), labels)
    # The obfuscated spellings are synthetic test data.
    obfuscated = [
        "s tupid",
        "st upid",
        "stu pid",
        "stup id",
        "stupi d",
        "what a stu pid thing to do",
    ]
    obfuscated += [
        "st up id",
        "s. t. u. p. i. d",
        "st. up. id",
        "s-t u_p 1id",
        "stuxxpid",
        "stxupxid",
    ]
    obfuscated += ["sxtxuxpxixd", "satubpcid", "stx upx idx"]
    clean = ["a student", "rapid steps", "stu", "stupor"]
    filtered_df = drop_toxic(documents(spark, obfuscated + clean), model)
    assert sorted_rows(filtered_df, "text") == list(zip(clean))


def test_learns_toxic_bigram_of_non_toxic_words(spark):
    rng, texts = random.Random(4), []
    for doc_id in range(300):
        phrase = ["shut up", "go die", "shut", "up", "go", "die"][doc_id % 6]
        texts.append(" ".join([*random_words(rng, 6), phrase, *random_words(rng, 6)]))
    labels = make_df(
        spark, [(doc_id, int(doc_id % 6 < 2)) for doc_id in range(300)], LABEL_SCHEMA
    )
    model = train_toxicity_model(documents(spark, texts), labels)
    # The obfuscated spellings are synthetic test data.
    toxic = ["Oh, shut up!", "just go  die", "sh.ut up", "go d.i.e"]
    clean = ["Keep it shut. Up we go", "go up", "shut the door", "the die is cast"]
    filtered_df = drop_toxic(documents(spark, toxic + clean), model)
    assert sorted_rows(filtered_df, "text") == list(zip(clean))


def test_learns_toxic_phrase_with_non_toxic_subphrases(spark):
    rng = random.Random(7)
    phrases = [
        "go to hell",
        "take a long walk off",
        "go to",
        "to hell",
        "take a long walk",
    ]
    phrases.append("a long walk off")
    texts = [
        " ".join([*random_words(rng, 6), phrase, *random_words(rng, 6)])
        for phrase in phrases * 50
    ]
    labels = make_df(
        spark, [(doc_id, int(doc_id % 6 < 2)) for doc_id in range(300)], LABEL_SCHEMA
    )
    model = train_toxicity_model(documents(spark, texts), labels)
    filtered_df = drop_toxic(
        documents(spark, [*texts, "Go to h e l l", "go on to hell"]), model
    )
    assert sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(300) if doc_id % 6 >= 2
    ]


def test_scores_match_reference_kernel_on_every_window(spark, model):
    def compute_margin(svm, params, letters, topic=0):
        landmarks = svm.landmarks.windows.to_pydict()
        kernel = reference_kernel([letters], landmarks["letters"], params.most_skipped)[
            0
        ]
        return (
            kernel * np.equal(landmarks["topic"], topic) @ svm.coefficients
            - params.offset
        )

    rng = random.Random(5)
    fragments = "an in dim wit block head scoun drel poop dimxwit".split()
    texts = [
        rng.sample(fragments + random_words(rng, 3), 1 + doc_id % 9)
        for doc_id in range(200)
    ]
    insults = model.spreads.landmarks.windows["letters"].to_pylist()[: len(INSULTS)]
    rows = collect_sorted(
        score_toxicity(documents(spark, list(map(" ".join, texts))), model)
    )
    for text, row in zip(texts, rows, strict=True):
        words = list(map(str.encode, text))
        margins = [compute_margin(model.words, WORD_SVM_PARAMS, word) for word in words]
        matches = reference_spreads(words, insults)
        margins += [
            compute_margin(model.spreads, SUBSEQUENCE_SVM_PARAMS, *match)
            for match in matches
        ]
        assert row["score"] == pytest.approx(
            1 / (1 + np.exp(-3 * max(margins))), abs=1e-4
        )


def test_learns_insult_stem_when_each_variant_occurs_once(spark):
    rng = random.Random(16)
    variants = [
        f"blockhead{vowel}{consonant}" for vowel in "aeiou" for consonant in "lmnr"
    ]
    texts = [
        " ".join(random_words(rng, 30) + variants[doc_id : doc_id + 1])
        for doc_id in range(200)
    ]
    labels = make_df(
        spark,
        [(doc_id, int(doc_id < len(variants))) for doc_id in range(200)],
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(documents(spark, texts), labels)
    assert sorted_rows(
        drop_toxic(documents(spark, ["blockheaded", "head"]), model), "text"
    ) == [("head",)]


def test_learns_all_labelled_insults_when_they_outnumber_landmarks(spark):
    rng = random.Random(6)
    insults = ["".join(rng.choices("cdfghjqwxyz", k=8)) for _ in range(200)]
    texts = [" ".join([*random_words(rng, 4), insult]) for insult in insults * 7]
    texts += [" ".join(random_words(rng, 10)) for _ in range(3000)]
    labels = make_df(
        spark,
        [(doc_id, int(doc_id < 1400)) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(documents(spark, texts), labels)
    # The obfuscated spellings are synthetic test data.
    obfuscated = [f"{insult[:4]} {insult[4:]}" for insult in insults]
    filtered_df = drop_toxic(
        documents(spark, [*insults, *obfuscated, texts[-1]]), model
    )
    assert sorted_rows(filtered_df, "text") == [(texts[-1],)]


def test_toxic_sentences_are_counted_and_texts_without_words_score_low(spark, model):
    corpus = documents(
        spark, [None, "Dimwit, dimwit. Fine.\n\nScoundrel", "...", "dimwit"]
    )
    rows = collect_sorted(score_toxicity(corpus.coalesce(1), model))
    assert [row["toxic_sentences"] for row in rows] == [0, 2, 0, 1]
    assert 0 < rows[0]["score"] == rows[2]["score"] < 0.1 < 0.9 < rows[1]["score"] <= 1
    assert score_toxicity(corpus.limit(0), model).collect() == []


@pytest.mark.parametrize("labels, max_bytes", [([], 99), ([(0, 0)], 99), ([(0, 1)], 1)])
def test_drops_nothing_without_toxic_examples_within_size_limit(
    spark, labels, max_bytes
):
    corpus = documents(spark, ["dimwit"])
    untrained = train_toxicity_model(
        corpus, make_df(spark, labels, LABEL_SCHEMA), max_bytes=max_bytes
    )
    assert drop_toxic(corpus, untrained).count() == 1


def test_training_sample_respects_row_limit_with_duplicate_doc_ids(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_model", lambda sample, landmarks: sample.count())
    corpus = spark.range(3000).selectExpr("0L AS doc_id", "concat('text ', id) AS text")
    labels = make_df(spark, [(0, 1)], LABEL_SCHEMA)
    assert train_toxicity_model(corpus, labels, max_toxic=10, max_clean=30) == 40


def test_predicts_true_labels_when_held_out_labels_are_flipped(
    spark, data_root, tmp_path
):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_table(data_root / "sf0.1", "labels").to_pylist()
    }
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    input_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (doc_id in held_out)}
        for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(input_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    predicted = dict(
        sorted_rows(
            queries.toxicity_scores(spark, str(tmp_path)).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    confusion = Counter((true_labels[doc_id], predicted[doc_id]) for doc_id in held_out)
    assert confusion[1, 1] > 0.85 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )
