"""Random-coefficients logit demand."""
