"""Text statistics against a plain statement of them, and learned rules on texts made up here."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from skillpulse.llm.quality_rules import  learn_rules


def plain_counts(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_a_rule_is_pruned_to_what_holds():
    dice = np.random.default_rng(5)
    table = pd.DataFrame({"signal": dice.random(3_000), "noise": dice.random(3_000)})
    rules = learn_rules(table, table["signal"].to_numpy() > 0.8)
    assert len(rules) == 1 and [(c.measure, c.above) for c in rules[0]] == [("signal", True)] and abs(rules[0][0].threshold - 0.8) < 0.01
    assert learn_rules(table, dice.random(3_000) < 0.1) == learn_rules(table, np.zeros(3_000, bool)) == learn_rules(table[:0], np.zeros(0, bool)) == []
