"""The racing models and jobs composed from the operators."""
