"""DataFrame-to-DataFrame operators: layers, scoring, history signals, reports, checks."""
