"""Column expressions: parsing, money, time, text keys and vector maths."""
