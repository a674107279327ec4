from voltmart.llm.line_dedup import without_boilerplate


def test_lines_on_many_sites_go(spark):
    # Made-up pages: one footer on seven sites, one on exactly five, one on four, one repeated on a single site.
    rows = [(i, f"own {i}\n  Footer \n\n" + ("five\n" if i < 5 else "") + ("four" if i < 4 else ""), f"s{i}", 1) for i in range(7)]
    rows += [(10 + i, "often here", "s0", 1) for i in range(30)] + [(50, None, "s1", 1), (51, "", None, 1), (1, rows[1][1], "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, found int")
    got = sorted(map(tuple, without_boilerplate(docs).collect()))

    def expected(i, text):
        lines = None if text is None else text.split("\n")
        kept = None if text is None else [l for l in lines if l.strip() not in ("Footer", "five")]
        return (i, 0, None) if text is None else (i, len(lines) - len(kept), "\n".join(kept))

    assert got == sorted(expected(i, t) for i, t, _, _ in rows)
    assert without_boilerplate(docs.limit(0)).count() == 0
