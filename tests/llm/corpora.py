"""Small test corpora. All text is synthetic."""

import random

FUNCTION_WORDS = "the of and to a in is that".split()
SYLLABLES = "ba de ki lo mu na pé ri so tü".split()


class TextGenerator(random.Random):
    def words(self, count):
        return [
            (
                self.choice(FUNCTION_WORDS)
                if self.random() < 0.3
                else "".join(self.choices(SYLLABLES, k=3))
            )
            for _ in range(count)
        ]

    def prose(self, word_count):
        words = self.words(word_count)
        return " ".join(
            " ".join(words[start : start + 12]).capitalize() + "."
            for start in range(0, word_count, 12)
        )

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.randrange(10**6)}"
        return " ".join(words)


EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        " \t\r\n\x0b\x0c",
        "one",
        "One",
        "two  words",
        "\x00\x1c\x1f \x85\xa0 ",
    ),
    *(
        "It's  they'LL 've 12,5%   \n\n  end ",
        "<|endoftext|>",
        "a <|endoftext|><|endoftext|> b<|endoftext",
    ),
    *(
        "ünï ☃ 𝄞 İß 👩‍👩‍👧",
        "漢字かな、。" * 300,
        "x" * 3_000,
        "ab " * 1_000,
        " " * 2_000 + "end",
    ),
]


def frame(spark, docs):
    """Create a DataFrame from a dict mapping id to text, or from a list of (id, text) pairs."""
    rows = list(docs.items()) if isinstance(docs, dict) else docs
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING")


def collect_by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row.doc_id: row[1] if len(columns) == 1 else row[1:] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
