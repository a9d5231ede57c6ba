"""The streamed fact: lines count once however they arrive, without a state that grows in memory."""

from kpiforge.sources.extract import fact_from_lines
from kpiforge.streaming import extract_stream as st


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_copies_are_looked_up_in_stored_lines(spark, make_lines, tmp_path):
    from tests.conftest import line
    # Made-up lines: the second file repeats a line of the first and holds one without a valid date.
    landed = [[line("a-shop", "A", "2021-01-01", line_no=1), line("a-shop", "A", "2021-02-01", line_no=2)],
              [line("a-shop", "A", "2021-01-01", line_no=1), line("b-shop", None, "2021-01-01", line_no=3),
               line("a-shop", "A", "no date", line_no=4)]]
    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for lines in landed:
        make_lines(lines).coalesce(1).write.mode("append").parquet(source)
        for query in st.start_fact_stream(spark, source, out):
            query.processAllAvailable()
            query.stop()
    expected = rows(fact_from_lines(make_lines(landed[0] + landed[1])))
    assert rows(st.read_stream_fact(spark, out)) == expected and len(expected) == 3
    assert [row.line_no for row in st.read_stream_quarantine(spark, out).collect()] == [4]
    assert not list((tmp_path / "out").glob("_checkpoints/*/state"))
    # A batch that stopped half-way is not read.
    fact_from_lines(make_lines(landed[0])).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{out}/fact/batch=9_stopped/sale_month=2021-01")
    assert rows(st.read_stream_fact(spark, out)) == expected


def test_lines_are_compared_only_for_extracts_that_came_before(spark, make_lines, tmp_path):
    from tests.conftest import line
    # Made-up lines; the last batch brings an extract again, with one more line.
    batches = [[line("a-shop", "A", "2021-01-01", extract_id=1, line_no=n) for n in (1, 2)],
               [line("a-shop", "A", "2021-01-02", extract_id=2, line_no=1)],
               [line("a-shop", "A", "2021-01-01", extract_id=1, line_no=n) for n in (1, 3)]]
    new = [st.new_lines(spark, make_lines(lines), str(tmp_path), number) for number, lines in enumerate(batches)]
    assert [sorted((row.extract_id, row.line_no) for row in lines.collect()) for lines in new] == [[(1, 1), (1, 2)], [(2, 1)], [(1, 3)]]
    assert "Join" not in new[1]._jdf.queryExecution().optimizedPlan().toString()
