"""Statistical models of adjusted returns and corporate actions.

Models use either MLlib or NumPy on partitions and tiles.
"""
