"""DataFrame -> DataFrame operators: cleaning, imputation, joins, reports, checks."""
