"""Column expressions: tokenisers and cleaning, JSON post fields, industry-code rules."""
