"""DataFrame operators: joins, reports, statistics, transforms, features, diagnostics and scoring."""
