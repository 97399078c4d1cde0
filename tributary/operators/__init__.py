"""DataFrame operators: relational steps, table writes, versions and message audits."""
