"""Small predictive models trained on silver tables. Fitted models are saved to a folder and loaded to score new rows."""
