"""Column expressions used across the warehouse: cleaning, flags, labels and codes.

All are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters Python's str.strip() removes: ASCII whitespace, the information
# separators 0x1C-0x1F, NEL and every Unicode space separator (no-break space
# included).
_WS_CLASS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
_EDGE_WS = rf"^{_WS_CLASS}+|{_WS_CLASS}+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: ColumnOrName, lower: bool = False) -> Column:
    """Strip all surrounding whitespace (tabs and no-break spaces too); optionally lower-case.

    Spark's ``trim`` only removes spaces, so a regular expression is used.
    """
    out = F.regexp_replace(_col(c), _EDGE_WS, "")
    return F.lower(out) if lower else out


def clean_status(c: ColumnOrName) -> Column:
    """A status or route value compared case- and space-insensitively."""
    return normalize_text(c, lower=True)


def fill_default(c: ColumnOrName, default) -> Column:
    """Missing value becomes ``default`` (accreditation B, wage 0, points 0.0)."""
    return F.coalesce(_col(c), F.lit(default))


# Text tokens that mean "true" when a flag arrives as text, boolean or number.
ACTIVE_LECTURER_TOKENS = ("true", "1", "aktif")
ACCEPTED_TOKENS = ("true", "1")


def truthy_flag(c: ColumnOrName, tokens: Sequence[str] = ACCEPTED_TOKENS) -> Column:
    """1 when the value written as lower-case text is one of ``tokens`` (no trimming); else 0, NULL included."""
    return F.when(F.lower(_col(c).cast("string")).isin(list(tokens)), F.lit(1)).otherwise(F.lit(0))


# Wage bands on the latest minimum wage (rupiah per month): lower bounds, highest first.
WAGE_BANDS = (("Tinggi", 3_500_000), ("Menengah", 2_500_000))
WAGE_BAND_DEFAULT = "Rendah"
WAGE_BAND_ORDER = ("Tinggi", "Menengah", "Rendah")


def band(c: ColumnOrName, bounds: Sequence[tuple[str, float]] = WAGE_BANDS, default: str = WAGE_BAND_DEFAULT) -> Column:
    """Label of the first band whose lower bound the value reaches; ``default`` otherwise (NULL too)."""
    value = _col(c)
    expr = None
    for label, lower_bound in bounds:
        cond = value >= F.lit(lower_bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def map_codes(c: ColumnOrName, mapping: Mapping) -> Column:
    """Code to label; an unknown code gives NULL."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


# Semester number to its label: 1 is the odd (first) semester, 2 the even one.
SEMESTER_LABELS = {1: "Ganjil", 2: "Genap"}


def semester_label(semester: ColumnOrName) -> Column:
    return map_codes(semester, SEMESTER_LABELS)


def term_quarter(semester: ColumnOrName) -> Column:
    """2 x semester - 1: 1 for the first semester, 3 for the second."""
    return (F.lit(2) * _col(semester) - F.lit(1)).cast("int")


def academic_year_span(start_year: ColumnOrName) -> Column:
    """'2020/2021' for a start year of 2020."""
    y = _col(start_year)
    return F.concat(y.cast("string"), F.lit("/"), (y + F.lit(1)).cast("string"))


def period_label(label: ColumnOrName, year_span: ColumnOrName) -> Column:
    """'Semester Ganjil 2020/2021'; NULL when the semester has no label (concat propagates NULL)."""
    return F.concat(F.lit("Semester "), _col(label), F.lit(" "), _col(year_span))


def zero_to_null(c: ColumnOrName) -> Column:
    """A zero score or GPA means 'not recorded' and becomes NULL."""
    return F.nullif(_col(c), F.lit(0))


PASS_MIN_POINTS = 1.0


def pass_flag(points: ColumnOrName, minimum: float = PASS_MIN_POINTS) -> Column:
    """1 when grade points (NULL as 0) reach ``minimum``, so a D passes."""
    return (F.coalesce(_col(points), F.lit(0)) >= F.lit(minimum)).cast("int")


MAX_ON_TIME_TERMS = 8


def on_time_flag(n_terms: ColumnOrName, status: ColumnOrName, max_terms: int = MAX_ON_TIME_TERMS) -> Column:
    """1 when the student took at most ``max_terms`` terms and has graduated; NULLs give 0."""
    cond = (_col(n_terms) <= F.lit(max_terms)) & (clean_status(status) == F.lit("lulus"))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


# The grading scale: lower score bound, letter and grade points, highest first.
GRADE_SCALE = (
    (85, "A", "4.0"),
    (80, "A-", "3.7"),
    (75, "B+", "3.3"),
    (70, "B", "3.0"),
    (65, "B-", "2.7"),
    (60, "C+", "2.3"),
    (55, "C", "2.0"),
    (45, "D", "1.0"),
    (0, "E", "0.0"),
)


def grade_letter(score: ColumnOrName) -> Column:
    """Letter of a score by the grading scale; NULL score gives NULL."""
    s = _col(score)
    expr = None
    for lower_bound, letter, _ in GRADE_SCALE[:-1]:
        cond = s >= F.lit(lower_bound)
        expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
    return expr.when(s.isNotNull(), F.lit(GRADE_SCALE[-1][1]))


def grade_points(score: ColumnOrName) -> Column:
    """Grade points (DECIMAL(3,1)) of a score by the grading scale; NULL score gives NULL."""
    s = _col(score)
    expr = None
    for lower_bound, _, points in GRADE_SCALE[:-1]:
        cond = s >= F.lit(lower_bound)
        value = F.lit(points).cast("decimal(3,1)")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.when(s.isNotNull(), F.lit(GRADE_SCALE[-1][2]).cast("decimal(3,1)"))


def clean_letter(c: ColumnOrName) -> Column:
    """Stored letter compared without padding or case: trimmed and upper-cased."""
    return F.upper(normalize_text(c))


def term_order(tahun_mulai: ColumnOrName, semester: ColumnOrName) -> Column:
    """Sortable term position (start year, semester); NULL for an unknown term."""
    return _col(tahun_mulai) * F.lit(10) + _col(semester)


def enrolment_window_start(tahun_mulai: ColumnOrName, semester: ColumnOrName) -> Column:
    """First day of a term's enrolment month: August for semester 1, February for semester 2, else NULL."""
    month = F.when(_col(semester) == 1, F.lit(8)).when(_col(semester) == 2, F.lit(2))
    return F.make_date(_col(tahun_mulai), month, F.lit(1))


# Shape of a student number: 'A', then at least five ASCII digits.
STUDENT_NUMBER_PATTERN = r"^A[0-9]{5,}\z"


def two_digits(n: ColumnOrName) -> Column:
    """Non-negative number below 100 as two digits ('07'); NULL otherwise."""
    v = _col(n)
    return F.when((v >= 0) & (v < 100), F.lpad(v.cast("string"), 2, "0"))


def audit_date(as_of) -> Column:
    return F.lit(as_of).cast("date")


def audit_timestamp(ts) -> Column:
    """A local load timestamp; built from ISO text so no time-zone conversion can shift it."""
    text = ts.isoformat(sep=" ") if hasattr(ts, "isoformat") else str(ts)
    return F.lit(text).cast("timestamp_ntz")


def student_number(entry_year: ColumnOrName, programme: ColumnOrName, seq: ColumnOrName) -> Column:
    """'A' + two-digit entry year + two-digit programme + four-digit sequence ('A2013' + '0042').

    ``format_string`` pads without truncating, so a sequence above 9999 keeps all its digits.
    """
    return F.format_string("A%02d%02d%04d", F.pmod(_col(entry_year), F.lit(100)), _col(programme), _col(seq))


def course_code(prefix: ColumnOrName, seq: ColumnOrName) -> Column:
    """First three characters of the prefix, upper-cased, then a three-digit number ('ILK007')."""
    return F.concat(F.upper(F.substring(_col(prefix), 1, 3)), F.format_string("%03d", _col(seq)))


LECTURER_NUMBER_BASE = 1_000_000_000


def lecturer_number(seq: ColumnOrName) -> Column:
    """Lecturer number: 10^9 + the lecturer's sequence number, as text."""
    return (F.lit(LECTURER_NUMBER_BASE) + _col(seq).cast("bigint")).cast("string")


def format_metric(value: ColumnOrName, digits: int, suffix: str = "") -> Column:
    """Fixed-decimal report label: the value rounded half-up to ``digits`` places, plus ``suffix``."""
    fixed = F.round(_col(value).cast("decimal(38,10)"), digits).cast(f"decimal(38,{digits})").cast("string")
    return F.concat(fixed, F.lit(suffix)) if suffix else fixed
