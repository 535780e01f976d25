"""DataFrame operators: parsing, scaling, fitting, scoring and evaluation."""
