"""Names of words."""

import numpy as np
import pyarrow as pa

from strata.llm.words import words_of


def test_long_words_of_two_letters_have_different_names():
    word = "a"
    while len(word) < 2048:                                   # Thue-Morse words, which defeat sums of powers
        word += word.translate(str.maketrans("ab", "ba"))
        twin = word.translate(str.maketrans("ab", "ba"))
        names = words_of(pa.array([f"{word} {twin}", None, f"{twin} x {word}"])).names
        assert names[0] == names[4] and names[1] == names[2] and len(np.unique(names)) == 3
