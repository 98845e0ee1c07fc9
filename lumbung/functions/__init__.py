"""Column expressions: text cleaning, flags, bands, grading scale, term labels, code formats,
exact half-up rounding and repeatable MD5 draws."""
