"""The warehouse over the smallest landed sample: laws of reloads and resumes."""

import pytest
from courtflow.plans import staging as S
from courtflow.session import read_table


def test_team_lines(spark):
    # Lines made up for the test.
    lines = spark.createDataFrame(
        [(0, "Harbor Gulls;HBG;Eastern;Coastal "), (1, ""), (2, "A;B;C"), (3, "A;B;C;D;"), (4, "A;B;C;D")],
        "line_no long, line string")
    st = S.stage_teams(lines)
    assert [(r.line_no, r.column4) for r in st.rows.orderBy("line_no").collect()] == [(0, "Coastal "), (4, "D")]
    assert sorted(r.line_no for r in st.rejects.collect()) == [2, 3]
    m = st.metrics.first()
    assert (m.read, m.removed, m.written) == (4, 2, 2)
