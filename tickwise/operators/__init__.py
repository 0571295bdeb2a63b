"""DataFrame -> DataFrame operators: decoding, bars, EMAs, signals, reports."""
