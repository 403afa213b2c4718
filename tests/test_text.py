from batchcraft.operators import text


def test_tokens_split_only_on_space_tab_newline_cr_formfeed(spark):
    # Made-up lines for the test: a vertical tab and a no-break space stay
    # inside tokens; punctuation and case are kept.
    lines = spark.createDataFrame([("The the the.\tx\x0by",), ("a\xa0b\fc\r",), ("",), ("   ",)],
                                  "value string")
    got = {r.word: r.n for r in text.word_count(lines).collect()}
    assert got == {"The": 1, "the": 1, "the.": 1, "x\x0by": 1, "a\xa0b": 1, "c": 1}


def test_file_contents_orders_lines_and_counts_code_points(spark):
    lines = spark.createDataFrame([("f", 2, "b\r"), ("f", 1, "é😀"), ("g", 1, "")],
                                  "file string, line_no long, value string")
    got = {r.file: r for r in text.file_contents(lines).collect()}
    assert got["f"].content == "é😀\nb\r" and got["f"].n_lines == 2 and got["f"].n_chars == 5
    assert got["g"].content == "" and got["g"].n_chars == 0


def test_file_contents_joins_chunks_in_line_order(spark):
    rows = [("f", n, f"l{n}") for n in range(1, 30)] + [("g", 7, "only")]
    lines = spark.createDataFrame(rows, "file string, line_no long, value string").repartition(4)
    got = {r.file: r for r in text.file_contents(lines, lines_per_chunk=4).collect()}
    assert got["f"].content == "\n".join(f"l{n}" for n in range(1, 30)) and got["f"].n_lines == 29
    assert got["g"].content == "only" and got["g"].n_lines == 1
