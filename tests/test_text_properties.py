"""Text expressions on strings with accents, emoji and odd white space, with results worked out by hand."""

from carelake.functions import text

CASES = [
    # value, stripped, cut to 12 characters, words, list items
    ("", "", "", [], []),
    (" \t\u00a0\n", "", "", [], []),
    ("fiebre", "fiebre", "fiebre", ["fiebre"], ["fiebre"]),
    ("  Niño\u00a0 con\ttos ", "Niño\u00a0 con\ttos", "Niño con tos", ["niño", "con", "tos"], ["Niño\u00a0 con\ttos"]),
    ("fiebre alta y tos", "fiebre alta y tos", "fiebre alta…", ["fiebre", "alta", "y", "tos"], ["fiebre alta y tos"]),
    ("deshidratación", "deshidratación", "deshidrataci…", ["deshidratación"], ["deshidratación"]),
    ("¿Qué?;; asma ;\U0001F44B", "¿Qué?;; asma ;\U0001F44B", "¿Qué?;;…", ["qué", "asma"], ["¿Qué?", "asma", "\U0001F44B"]),
    ("a_1-b.C", "a_1-b.C", "a_1-b.C", ["a_1", "b", "c"], ["a_1-b.C"]),
]


def test_text_expressions(spark):
    df = spark.createDataFrame([(i, x[0]) for i, x in enumerate(CASES)], "i int, v string")
    got = df.select("i", text.ustrip("v"), text.trim_to("v", 12), text.words("v"), text.split_list("v")).collect()
    assert {x[0]: tuple(x)[1:] for x in got} == {i: x[1:] for i, x in enumerate(CASES)}
