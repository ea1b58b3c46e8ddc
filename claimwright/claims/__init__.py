"""DataFrame transformations for claims: reports, cleaning, rules, labels and features."""
