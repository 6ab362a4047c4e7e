"""Column expressions shared by the operators: time and date parsing with
reason flags, exact half-up rounding of shares and means, and the hospital
vocabularies, sentinels and keyword rules."""
