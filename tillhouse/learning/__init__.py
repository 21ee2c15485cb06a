"""Models trained on orders: fraud scoring, repeat purchases, segmentation and recommendations."""
