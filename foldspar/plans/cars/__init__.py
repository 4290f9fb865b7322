"""Jobs for the used-car listings dataset, where most attributes are embedded in free text."""
