"""Chats, embeddings, toxicity and connected components, over small made-up rows."""

import hashlib

import numpy as np
import pytest

from dimloom.llm import chat_format, embedding_dedup, toxicity
from dimloom.llm.components import connected_components

CONTROL = "<|im_end|><|im_start|>assistant <\\|x"  # the template's own control strings, made up as a text


def test_chats_read_back_as_they_were(spark):
    rows = [(1, 0, "user", CONTROL), (1, 1, "assistant", CONTROL), (2, 0, "assistant", None), (2, 0, None, "a\nb"), (None, 5, "us\ner\\n", "")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_chats(chats)).collect()}
    for conv_id, turns in {1: rows[:2], 2: [rows[3], rows[2]], None: rows[4:]}.items():
        every = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(every.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert found[1].in_order and not found[2].in_order
    assert chat_format.read_back(chat_format.format_chats(chats.limit(0))).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 32))
    vectors = (centres[rng.integers(0, 60, 400)] + 0.15 * rng.standard_normal((400, 32))).astype("f4").tolist()
    vectors[:6] = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [], vectors[10]]
    labels = [None if i == 7 else i % 2 for i in range(400)]
    frame = spark.createDataFrame(list(zip(range(400), vectors, labels)), "vec_id long, embedding array<float>, label int")
    usable = [i for i in range(5, 400) if i != 7]
    unit = np.zeros((400, 32))
    unit[usable] = [np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in usable]
    near = (unit @ unit.T >= embedding_dedup.SIMILARITY) & np.equal.outer(np.arange(400) % 2, np.arange(400) % 2)
    np.fill_diagonal(near, True)
    component = np.arange(400)
    for _ in range(20):
        component = np.array([component[n].min() for n in near])
    rows = embedding_dedup.near_duplicates(frame).orderBy("vec_id").collect()
    found, expected = np.array([r.n_links for r in rows]), near.sum(axis=1) - 1
    assert (found <= expected).all() and found.sum() >= 0.98 * expected.sum() > 0
    assert np.mean([r.component_id for r in rows] == component) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert embedding_dedup.near_duplicates(frame.limit(0)).count() == 0


@pytest.mark.parametrize("dimensions", [1, 2, 3, 4])
def test_pairs_of_few_dimensions_collide(dimensions):
    rng = np.random.default_rng(4)
    fitted = embedding_dedup.fit_projections(rng.standard_normal((100, dimensions)), 1e-3)
    a = embedding_dedup._units(rng.standard_normal((3000, dimensions)))
    b = embedding_dedup._units(a + 0.3 * rng.standard_normal(a.shape))
    near = (a * b).sum(axis=1) >= embedding_dedup.SIMILARITY
    times = np.zeros(near.sum())
    for number in range(fitted.groups):
        x, y = (v[near] @ fitted.group(number) for v in (a, b))
        times += embedding_dedup.shared_places(x, y, fitted.end, fitted.window)
    assert near.sum() > 500 and np.mean(times >= embedding_dedup.COLLISIONS) > 0.99


def test_candidate_pairs_grow_in_proportion(spark):
    rng = np.random.default_rng(5)
    candidates = []
    for size in (4000, 16000):
        vectors = rng.standard_normal((size, 48)).astype("f4")
        fitted = embedding_dedup.fit_projections(vectors[:1000], (embedding_dedup.PLACE_SIZE / size) ** 0.5)
        classes = spark.createDataFrame([(i, 0, v) for i, v in enumerate(vectors.tolist())], "node long, label int, embedding array<float>")
        candidates.append(embedding_dedup._collisions(embedding_dedup._places(classes, fitted), fitted.window).count())
    assert 0 < candidates[1] < 6 * candidates[0]  # four times the vectors; all pairs would be sixteen times as many


def test_toxicity_reads_text_without_blanks_to_its_end(spark):
    # Characters made up for the test, without meaning.
    text = "".join(chr(0x4E00 + i * i % 500) for i in range(120))
    for word in (text, "glued" * 30 + "end"):
        found = toxicity.pieces(word)
        assert all(any(word[i : i + 8] in p for p in found) for i in range(len(word) - 7))
    assert toxicity.pieces("x" * 64 + "...") == ["x" * 64 + "..."]
    texts = [text, text[:100] + "\u9f8d\u9f9c\u9f4b" + text[103:]]
    scored = toxicity.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), toxicity.ToxicityModel())
    assert len({r.score for r in scored.collect()}) == 2


def test_toxicity_learns_words_and_their_forms(spark):
    rng = np.random.default_rng(2)
    clean = ["".join(rng.choice(list("abcdeilmnorst"), 6)) for _ in range(300)]

    def text(i, toxic):
        words = rng.choice(clean, rng.integers(20, 150)).tolist()
        if toxic:
            words[rng.integers(len(words))] = f"vileword{rng.choice(clean)}"
        return i, " ".join(words), int(toxic)

    rows = [text(i, i % 4 == 0) for i in range(1200)]
    frame = spark.createDataFrame([*rows, (2000, None, None), (2001, "", 1)], "doc_id long, text string, toxic int")
    scored = toxicity.held_out_scores(frame.drop("toxic"), frame.select("doc_id", "toxic")).collect()
    truth = {i: t for i, _, t in rows}
    held = [(r.predicted, truth[r.doc_id]) for r in scored if r.held_out and r.doc_id in truth]
    assert len(held) > 150 and np.mean([p == t for p, t in held]) > 0.9
    assert len(scored) == 1202 and all(0 <= r.score <= 1 for r in scored)


def test_toxicity_without_anything_to_learn_from(spark):
    texts = spark.createDataFrame([(0, "some text"), (1, None), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(0, None), (7, 1)], "doc_id long, toxic int")
    for rows in (labels, labels.limit(0)):
        found = toxicity.held_out_scores(texts, rows).collect()
        assert len(found) == 3 and all(r.score < 1e-12 and r.predicted == 0 for r in found)
    assert toxicity.held_out_scores(texts.limit(0), labels).count() == 0


def test_gradients_agree_with_differences():
    model, rng = toxicity.ToxicityModel(1), np.random.default_rng(1)
    x, real, toxic = rng.standard_normal((5, 3, 6 * toxicity.UNITS)), np.ones((5, 3), bool), np.array([1, 0, 1])

    def loss(x):
        z = model.logits(x, real)
        return np.mean(np.log1p(np.exp(z)) - toxic * z)

    d_x, _ = model.gradients(x, real, toxic)
    for at in [(0, 0, 0), (2, 1, 9), (4, 2, 20), (1, 0, 30), (3, 2, 45)]:
        step = np.zeros_like(x)
        step[at] = 1e-2
        assert abs((loss(x + step) - loss(x - step)) / 2e-2 - d_x[at]) < 1e-4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (5, None), (300, 300)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found[i] for i in range(1, 101)} == dict.fromkeys(range(1, 101), 0)
    assert found[201] == 200 and 300 not in found


def test_components_of_a_node_with_many_links(spark):
    hubs = [(7, i) for i in range(1000, 6000)] + [(i, 3) for i in range(5999, 9000)] + [(20000, 20001)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(hubs, "a long, b long")).collect()}
    assert found == {7: 3, 20001: 20000, **dict.fromkeys(range(1000, 9000), 3)}
