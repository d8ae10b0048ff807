"""Feature engineering, revenue models and their evaluation, demand forecasting and customer segmentation."""
