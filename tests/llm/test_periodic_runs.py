"""Passages that repeat back to back, against a search through all periods."""

import random

import pytest

from terroir.llm.periodic_runs import MIN_WORDS, find_runs, without_repeats


def all_runs(words):
    """Every run, found by comparing the words with themselves at each distance."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at - start >= max(MIN_WORDS, 3 * period):
                run = words[start:at]
                if not any(run[d:] == run[:-d] for d in range(1, period)):
                    found.append((start, at - start, period))
            at += 1
    return sorted(found)


@pytest.mark.parametrize("kinds", [1, 2, 3, 30])
def test_runs_equal_those_of_all_periods(kinds):
    rng, total = random.Random(kinds), 0
    for _ in range(300):
        words = [rng.randrange(kinds) for _ in range(rng.randrange(200))]
        for _ in range(rng.randrange(4) if words else 0):
            start, period = rng.randrange(len(words)), rng.randint(1, 40)
            for i in range(start + period, min(len(words), start + rng.randint(20, 150))):
                words[i] = words[i - period]
        assert find_runs(words) == all_runs(words)
        total += len(find_runs(words))
    assert total > 50


def test_one_period_is_left():
    words = "so it goes".split() * 10 + ["end"]
    assert find_runs(words) == [(0, 30, 3)]
    assert without_repeats(words, [(0, 30, 3)]) == ["so", "it", "goes", "end"]
    assert find_runs("so it goes".split() * 7) == []  # 21 words are too few
