"""DataFrame transformations that do not depend on the current time or publish any output."""
