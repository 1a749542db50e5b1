"""DataFrame transformations, parameterized by column names, rules and word lists."""
