"""Exceptions of the toxicity lexicon (terms and texts are made up for the test)."""

import numpy as np

from reelcast.llm.toxicity import Lexicon, _parts, fold, folding_table, weigh


def test_an_occurrence_is_excepted_once():
    lexicon = Lexicon({" grumb": 4.0, " to grumb": -4.0, " grumble time ": -4.0})
    texts = ["you grumble", "like to grumble time here", "like to grumble time here and you grumble", "to grumble", "a grumble time b"]
    weights = weigh(fold(texts, folding_table()), lexicon.automaton())
    assert [w > 0 for w in weights] == [True, False, True, False, False]


def test_parts_cover_all_texts():
    sizes = np.array([3, 0, 1 << 20, 5, 1 << 18, 1 << 18, 7, 0])
    parts = list(_parts(sizes))
    assert [k for p in parts for k in range(p.start, p.stop)] == list(range(len(sizes)))
    assert all(sizes[p].sum() <= 1 << 19 or p.stop - p.start == 1 for p in parts)
    assert list(_parts(np.array([], dtype=int))) == []
