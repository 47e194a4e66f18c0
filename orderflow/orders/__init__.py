"""Order processing: actions, the event archive, order state and order lifecycles."""
