"""Jobs over the tables with NULLs, repeated rows and repeated keys, against SQL."""

from __future__ import annotations

import pytest
from lumbung.plans import jobs
from lumbung.sources.tables import STAGE_SOURCE_EXTRACTS_SQL, stage_source_extracts_job


@pytest.mark.parametrize("job", [jobs.load_dim_demografi_ekonomi_job])
def test_conflicting_wage_lines_fail_the_job(spark, sf_odd, job):
    with pytest.raises(ValueError, match="conflicting"):
        job(spark, sf_odd).collect()
