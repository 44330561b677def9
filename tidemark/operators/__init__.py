"""DataFrame-to-DataFrame operators: constraints, history, mutations, numbering, profiles, audits."""
