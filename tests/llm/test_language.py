"""Language of texts from their bytes.  The texts are made up for the tests."""

import numpy as np
import pytest

from comanda.llm import language_cnn
from helpers import data_dir


def test_held_out_languages(spark):
    known = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    got = language_cnn.document_languages_job(spark, data_dir("sf0.01")).join(known, "doc_id")
    held = [(r.lang, r.lang_pred) for r in got.collect() if r.held_out]
    assert got.count() == known.count()
    assert sum(a == b for a, b in held) > 0.98 * len(held) > 300


ODD = [
    (1, "the river and the stone were cold", "en"), (1, "the river and the stone were cold", "en"), (2, None, "en"), (3, "", None),
    (4, "123 ... !?", "en"), (5, "ré été où", "fr"), (6, "THE RIVER " * 60_000, None), (7, "漢字", None),
]


@pytest.fixture(scope="module")
def odd(spark):
    # Extra columns named like the result's.
    return spark.createDataFrame([(*r, "x", 1) for r in ODD], "doc_id long, text string, lang string, score string, lang_pred int")


def test_odd_texts(odd):
    net = language_cnn.train(odd)
    got = sorted(tuple(r) for r in language_cnn.predict(odd, net).collect())
    assert [r[0] for r in got] == [1, 1, 2, 3, 4, 5, 6, 7] and got[0] == got[1]
    assert {r[0] for r in got if r[1] == "und"} == {2, 3, 4}
    assert all(0 <= r[2] <= 1 for r in got) and {r[1] for r in got} <= {"en", "fr", "und"}


def test_nothing_to_learn_from(odd):
    none = odd.where("false")
    assert language_cnn.train(none) is None and language_cnn.predict(none, None).count() == 0
    assert {r.lang_pred for r in language_cnn.predict(odd, None).collect()} == {"und"}


def test_slopes_match_differences():
    rng = np.random.RandomState(1)
    net = language_cnn.ByteNetwork.fresh(["a", "b"], rng)
    windows, labels = rng.randint(1, 256, (6, language_cnn.WINDOW)).astype(np.uint8), np.array([0, 1, 0, 1, 1, 0])
    for name in ("vectors", "filters", "layer"):
        setattr(net, name, getattr(net, name).astype(float))
    loss = lambda: -np.log(language_cnn.softmax(net.responses(windows) @ net.layer)[np.arange(6), labels]).mean()
    for weights, slopes in zip((net.vectors, net.filters, net.layer), language_cnn.gradients(net, windows, labels)):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        weights[at] += 1e-6
        high = loss()
        weights[at] -= 2e-6
        assert (high - loss()) / 2e-6 == pytest.approx(slopes[at], rel=1e-2)
        weights[at] += 1e-6


def test_every_byte_is_in_a_window():
    import pyarrow as pa

    text = "".join(chr(97 + i % 26) for i in range(3000))
    windows, owner, held = language_cnn.byte_windows(pa.array([text, None, "ab"]))
    step = language_cnn.WINDOW - max(language_cnn.WIDTHS) + 1
    assert b"".join(w.tobytes()[:step] for w in windows[owner == 0]).rstrip(b"\0").decode() == text
    assert (owner == 1).sum() == 1 and held[owner == 1][0] == 0 and held[owner == 2][0] == 2
