"""Models trained on the ledger: fraud scoring, threshold tuning, peer grouping and behavioural baselines."""
