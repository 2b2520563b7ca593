"""Row-level rules, keyed totals and orderings."""
