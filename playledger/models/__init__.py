"""Models trained on the logs. Each training job publishes its model, scores and quality metrics."""
