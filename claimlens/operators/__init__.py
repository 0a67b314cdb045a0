"""DataFrame-to-DataFrame operators of the fraud analytics build."""
