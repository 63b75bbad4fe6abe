"""Language-model scores equal a plain restatement, in every script."""

import math
from collections import Counter

import pytest

from cohortkit.llm.scoring import score_documents

# made-up sentences; the second and third have words of equal length
TEXTS = ["The quick brown fox jumps over the lazy dog", "дом стоит на горе", "кот лежит на печи", "我们喜欢读书", "𝒳𝒴 𝒳𝒴", None, "", "a",
         "The quick brown fox jumps over the lazy dog", "the slow fox", "х" * 300]


def units(text):
    data = text.lower().encode("utf-16-le")
    return [data[i:i + 2] for i in range(0, len(data), 2)]


def model(texts, scale=1.0):
    """Chance of a token after the three before it, from counts of all orders."""
    counts, seen = Counter(), Counter()
    for text in texts:
        tokens = ["start"] * 3 + units(text)
        for i in range(3, len(tokens)):
            for n in range(4):
                counts[tuple(tokens[i - n:i + 1])] += scale
                seen[n, tuple(tokens[i - n:i])] += scale

    def chance(gram):
        below = chance(gram[1:]) if len(gram) > 1 else 1 / 65536
        return (counts[gram] + 5 * below) / (seen[len(gram) - 1, gram[:-1]] + 5)

    return chance


@pytest.mark.parametrize("held", [3, 1000])  # nearly all n-grams meet their losses in the join, or none
def test_equals_a_plain_model(spark, held):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, gram string")
    got = {r.doc_id: r for r in score_documents(docs, docs.where("doc_id in (0, 1, 3)"), held=held).collect()}
    assert len(got) == len(TEXTS) and got[0].gram == "kept"
    whole, wanted = [t for t in TEXTS if t], [TEXTS[i] for i in (0, 1, 3)]
    size = [sum(len(units(t)) for t in texts) for texts in (wanted, whole)]
    models = model(wanted), model(whole, size[0] / size[1])
    for i, text in enumerate(TEXTS):
        score = got[i].lm_score
        if not text:
            assert tuple(score) == (0, None, None, None)
            continue
        tokens = ["start"] * 3 + units(text)
        losses = [-sum(math.log(m(tuple(tokens[j - 3:j + 1]))) for j in range(3, len(tokens))) / (len(tokens) - 3) for m in models]
        assert score.tokens == len(tokens) - 3
        assert list(score)[1:] == pytest.approx([*losses, losses[0] - losses[1]])
    assert got[0].lm_score == got[8].lm_score and got[1].lm_score.difference < got[2].lm_score.difference - 0.1
