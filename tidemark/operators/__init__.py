"""DataFrame operators: windowed counts, rankings, sequence detectors and arrival-order replay."""
