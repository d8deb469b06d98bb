"""Analytics operators: plain DataFrame -> DataFrame functions, one module per family."""
