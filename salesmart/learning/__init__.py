"""Models trained on sales history: customer clustering, churn risk and demand forecasting."""
