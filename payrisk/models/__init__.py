"""Models trained on payments, scores and reported fraud."""
